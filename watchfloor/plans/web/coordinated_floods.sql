-- uses: complete_requests
WITH flooders AS (
    SELECT event_window, ip, count(*) AS sent, sum(sent) OVER (PARTITION BY event_window) AS window_total
    FROM complete_requests GROUP BY event_window, ip HAVING sent > 50
    QUALIFY count(*) OVER (PARTITION BY event_window) >= 3
), numbered AS (
    SELECT *, epoch(event_window) - 10 * dense_rank() OVER (ORDER BY event_window) AS flood FROM flooders
)
SELECT min(event_window) AS flood_start, max(event_window) + INTERVAL 10 SECOND AS flood_end,
    count(DISTINCT ip) AS addresses, sum(sent)::BIGINT AS requests, max(window_total)::BIGINT AS peak_requests
FROM numbered GROUP BY flood
