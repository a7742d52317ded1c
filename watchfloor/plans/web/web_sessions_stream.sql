-- uses: complete_requests
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) + INTERVAL 30 MINUTE AS opens
    FROM complete_requests
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY event_time) AS session FROM marked
)
SELECT ip, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests,
    count(*) FILTER (status >= 400) AS http_errors, coalesce(sum(bytes), 0)::BIGINT AS bytes_total
FROM numbered GROUP BY ip, session
