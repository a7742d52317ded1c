-- uses: timed_host_alerts
WITH escalated AS (
    SELECT a.host, a.event_time AS entered_at, min(b.event_time) AS escalated_at
    FROM timed_host_alerts a JOIN timed_host_alerts b ON b.host = a.host AND b.event_time > a.event_time
    WHERE a.rule_id = '5720' AND a.host <> '' AND b.rule_id IN ('5402', '5902')
    GROUP BY ALL
)
SELECT e.*, min(event_time) AS tampered_at, first(file_path ORDER BY event_time, file_path NULLS LAST) AS file_path
FROM escalated e JOIN timed_host_alerts t ON t.host = e.host AND event_time > escalated_at
WHERE rule_id IN ('550', '553')
GROUP BY ALL HAVING tampered_at <= entered_at + INTERVAL 15 MINUTE
