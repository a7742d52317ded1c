-- uses: complete_requests
WITH windows AS (
    SELECT event_window::DATE AS event_date, path, count(*) AS hits,
        row_number() OVER (PARTITION BY event_window ORDER BY hits DESC, path) <= 5 AS kept
    FROM complete_requests GROUP BY event_window, path
)
SELECT event_date, (row_number() OVER (PARTITION BY event_date ORDER BY sum(hits) DESC, path))::INT AS place, path,
    sum(hits)::BIGINT AS requests, coalesce(sum(hits) FILTER (kept), 0)::BIGINT AS summarised_requests
FROM windows GROUP BY event_date, path
QUALIFY place <= 10
