-- uses: timed_web_rows, audited_statements, timed_host_alerts
WITH delays AS (
    SELECT 'web_requests' AS feed, received_at - event_time AS delay FROM timed_web_rows
    UNION ALL SELECT 'sql_audit', received_at - event_time FROM audited_statements
    UNION ALL SELECT 'host_alerts', received_at - event_time FROM timed_host_alerts
)
SELECT feed, wait_seconds, count(*) FILTER (epoch(delay) > wait_seconds) AS late, count(*) AS messages,
    late / messages AS late_share
FROM delays, unnest([10, 60, 300, 1800, 7200, 43200]) AS waits (wait_seconds)
GROUP BY feed, wait_seconds
