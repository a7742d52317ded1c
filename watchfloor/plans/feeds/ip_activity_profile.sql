-- uses: timed_web_rows, audited_statements, timed_host_alerts
WITH seen AS (
    SELECT 'web' AS feed, ip, event_time, status FROM timed_web_rows
    UNION ALL BY NAME SELECT 'db' AS feed, ip_source AS ip, event_time, user_db, rows_returned FROM audited_statements
    UNION ALL BY NAME SELECT 'host' AS feed, ip, event_time, host FROM timed_host_alerts
)
SELECT ip, count(*) FILTER (feed = 'web') AS requests, count(*) FILTER (status >= 400) AS http_errors,
    count(*) FILTER (feed = 'db') AS statements, count(DISTINCT user_db) AS db_accounts,
    coalesce(sum(rows_returned), 0)::BIGINT AS rows_returned, count(*) FILTER (feed = 'host') AS host_alert_count,
    count(DISTINCT nullif(host, '')) AS hosts, count(DISTINCT feed)::INT AS feeds,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM seen WHERE ip <> '' GROUP BY ip
