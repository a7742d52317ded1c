-- uses: audited_statements
WITH reads AS (
    SELECT DISTINCT msg_partition, msg_offset, user_db, event_time, rows_returned,
        regexp_extract(lowered, '(?s)^(.*) limit ([0-9]{1,9}) offset ([0-9]{1,9})$', ['stem', 'n', 'm']) AS part
    FROM audited_statements WHERE part['n'] <> ''
), linked AS (
    SELECT *, part.stem AS query_stem, row_number() OVER sequence AS turn,
        part.m::BIGINT = lag(part.m::BIGINT + part.n::BIGINT) OVER sequence AS goes_on
    FROM reads
    WINDOW sequence AS (PARTITION BY user_db, part.stem ORDER BY event_time, part.m::BIGINT, msg_partition, msg_offset)
), numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY user_db, query_stem ORDER BY turn) AS run
    FROM linked
)
SELECT user_db, query_stem, min(event_time) AS first_read, max(event_time) AS last_read, count(*) AS pages,
    arg_min(part.m::BIGINT, turn) AS first_offset, sum(rows_returned)::BIGINT AS rows_returned
FROM numbered GROUP BY user_db, query_stem, run HAVING pages >= 5
