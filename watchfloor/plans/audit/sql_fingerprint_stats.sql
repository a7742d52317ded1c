-- uses: audited_statements
WITH masked AS (
    SELECT *, regexp_replace(regexp_replace(lowered, $$'[^']*'$$, '?', 'g'), '[0-9]+', '?', 'g') AS bare
    FROM audited_statements
)
SELECT regexp_replace(trim(regexp_replace(bare, '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' '), '\?([, ]*\?)+', '?', 'g')
        AS fingerprint,
    count(*) AS statements, count(DISTINCT user_db) AS accounts, sum(rows_returned)::BIGINT AS rows_returned,
    max(duration_ms) AS max_duration_ms, min(event_time) AS first_seen
FROM masked GROUP BY fingerprint
