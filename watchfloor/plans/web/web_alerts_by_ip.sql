-- uses: complete_requests
WITH addresses AS (
    SELECT event_window, ip, count(*) AS sent,
        count(*) FILTER (status BETWEEN 500 AND 599) AS failed, count(*) FILTER (status BETWEEN 400 AND 499) AS refused,
        count(*) FILTER (watched_path) AS probes, count(*) FILTER (len(scanners) > 0) AS scans,
        string_agg(DISTINCT path, ',' ORDER BY path) FILTER (watched_path) AS paths,
        string_agg(DISTINCT ua, ',' ORDER BY ua) FILTER (len(scanners) > 0) AS agents,
        sum(sent) OVER whole AS all_sent, sum(failed) OVER whole AS all_failed, sum(refused) OVER whole AS all_refused
    FROM complete_requests GROUP BY event_window, ip
    WINDOW whole AS (PARTITION BY event_window)
), alerts AS (
    SELECT event_window, 'HIGH_REQUEST_RATE' AS rule, 'CRITICAL' AS severity, ip, sent AS hits,
        NULL::DOUBLE AS rate, NULL::VARCHAR AS matches
    FROM addresses WHERE sent > 50
    UNION ALL
    SELECT event_window, 'HIGH_5XX_RATE', 'HIGH', ip, failed, round(1000 * all_failed / all_sent) / 1000, NULL
    FROM addresses WHERE failed > 0 AND 100 * all_failed > 20 * all_sent
    UNION ALL
    SELECT event_window, 'HIGH_4XX_RATE', 'MEDIUM', ip, refused, round(1000 * all_refused / all_sent) / 1000, NULL
    FROM addresses WHERE refused > 0 AND 100 * all_refused > 30 * all_sent
    UNION ALL SELECT event_window, 'SUSPICIOUS_PATH', 'HIGH', ip, probes, NULL, paths FROM addresses WHERE probes > 0
    UNION ALL
    SELECT event_window, 'MALICIOUS_USER_AGENT', 'MEDIUM', ip, scans, NULL, agents FROM addresses WHERE scans > 0
)
SELECT event_window AS window_start, event_window + INTERVAL 10 SECOND AS window_end, * EXCLUDE (event_window)
FROM alerts
