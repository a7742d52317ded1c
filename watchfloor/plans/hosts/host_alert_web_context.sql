-- uses: timed_host_alerts, complete_requests
WITH attacks AS (
    SELECT DISTINCT msg_partition, msg_offset, event_time AS alert_time, rule_id, ip
    FROM timed_host_alerts WHERE rule_id IN ('31151', '31152', '31301') AND ip <> ''
)
SELECT a.*, count(event_time) AS requests, count(*) FILTER (status >= 400) AS http_errors,
    first(path ORDER BY event_time DESC, path) FILTER (event_time <= alert_time) AS last_path
FROM attacks a LEFT JOIN complete_requests r
    ON r.ip = a.ip AND event_time BETWEEN alert_time - INTERVAL 60 SECOND AND alert_time + INTERVAL 60 SECOND
GROUP BY ALL
