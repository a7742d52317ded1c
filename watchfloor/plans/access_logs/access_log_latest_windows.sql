-- uses: access_log_ingest
WITH latest AS (
    SELECT time_bucket(INTERVAL 10 SECOND, event_time) AS window_start, count(*) AS requests_total,
        count(DISTINCT ip) AS unique_ips, (sum(bytes) // 1024)::BIGINT AS kib,
        list_max(map_values(histogram(ip))) > 50 AS suspicious
    FROM access_log_ingest WHERE event_time IS NOT NULL
    GROUP BY window_start ORDER BY window_start DESC LIMIT 10
)
SELECT window_start, (row_number() OVER (ORDER BY window_start))::INT AS place, * EXCLUDE (window_start) FROM latest
