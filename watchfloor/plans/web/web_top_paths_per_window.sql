-- uses: complete_requests
SELECT event_window AS window_start, path, count(*) AS requests,
    (row_number() OVER (PARTITION BY event_window ORDER BY requests DESC, path))::INT AS place
FROM complete_requests GROUP BY event_window, path
QUALIFY place <= 5
