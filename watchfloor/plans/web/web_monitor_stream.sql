-- uses: complete_requests
WITH alerts AS (
    SELECT arrival_window, 'HIGH_REQUEST_RATE' AS rule, 'CRITICAL' AS severity, ip, count(*) AS hits,
        NULL::BIGINT AS requests, NULL::VARCHAR AS matches
    FROM complete_requests GROUP BY arrival_window, ip HAVING hits > 50
    UNION ALL
    SELECT arrival_window, 'HIGH_5XX_RATE', 'HIGH', '', count(*) FILTER (status BETWEEN 500 AND 599) AS hits,
        count(*), NULL
    FROM complete_requests GROUP BY arrival_window HAVING 100 * hits > 20 * count(*)
    UNION ALL
    SELECT arrival_window, 'HIGH_4XX_RATE', 'MEDIUM', '', count(*) FILTER (status BETWEEN 400 AND 499) AS hits,
        count(*), NULL
    FROM complete_requests GROUP BY arrival_window HAVING 100 * hits > 30 * count(*)
    UNION ALL
    SELECT arrival_window, 'SUSPICIOUS_PATH', 'HIGH', '', NULL, NULL, string_agg(DISTINCT path, ',' ORDER BY path)
    FROM complete_requests WHERE watched_path GROUP BY arrival_window
    UNION ALL
    SELECT arrival_window, 'MALICIOUS_USER_AGENT', 'MEDIUM', '', NULL, NULL, string_agg(DISTINCT ua, ',' ORDER BY ua)
    FROM complete_requests WHERE len(scanners) > 0 GROUP BY arrival_window
)
SELECT arrival_window AS window_start, arrival_window + INTERVAL 10 SECOND AS window_end, rule, severity, ip, hits,
    round(1000 * hits / requests) / 1000 AS rate, matches
FROM alerts
