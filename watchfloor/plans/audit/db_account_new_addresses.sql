-- uses: audited_statements
WITH dated AS (
    SELECT *, min(event_time) OVER (PARTITION BY user_db, ip_source) AS first_seen,
        min(event_time) OVER (PARTITION BY user_db) AS account_since
    FROM audited_statements WHERE ip_source <> ''
)
SELECT user_db, ip_source, first_seen, count(*) AS statements, sum(rows_returned)::BIGINT AS rows_returned,
    account_since
FROM dated WHERE event_time::DATE = first_seen::DATE AND first_seen::DATE > account_since::DATE
GROUP BY ALL
