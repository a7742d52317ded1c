-- uses: complete_requests, audited_statements
WITH volumes AS (
    SELECT 'HIGH_REQUEST_RATE' AS rule, event_window, ip AS actor, count(*) AS volume
    FROM complete_requests GROUP BY ALL
    UNION ALL SELECT 'HIGH_QUERY_VOLUME', event_window, user_db, count(*) FROM audited_statements GROUP BY ALL
    UNION ALL
    SELECT 'HIGH_ROWS_RETURNED', event_window, user_db, sum(rows_returned) FROM audited_statements GROUP BY ALL
), settings AS (
    SELECT 'HIGH_REQUEST_RATE' AS rule, unnest([25, 50, 100, 200])::BIGINT AS threshold
    UNION ALL SELECT 'HIGH_QUERY_VOLUME', unnest([15, 30, 60, 120])
    UNION ALL SELECT 'HIGH_ROWS_RETURNED', unnest([250, 500, 1000, 2000])
)
SELECT s.*, count(actor) AS alerts, count(DISTINCT actor) AS actors, count(DISTINCT event_window) AS windows
FROM settings s LEFT JOIN volumes v ON v.rule = s.rule AND volume > threshold
GROUP BY ALL
