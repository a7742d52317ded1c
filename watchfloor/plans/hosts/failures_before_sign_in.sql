-- uses: timed_host_alerts
WITH sign_ins AS (
    SELECT DISTINCT ip, host, event_time AS signed_in_at
    FROM timed_host_alerts WHERE rule_id = '5720' AND ip <> '' AND host <> ''
)
SELECT s.*, count(event_time) AS failures, count(DISTINCT nullif(account, '')) AS accounts_tried,
    min(event_time) AS first_failure
FROM sign_ins s LEFT JOIN (SELECT * FROM timed_host_alerts WHERE rule_id IN ('5503', '5700', '5710')) f
    ON f.ip = s.ip AND f.host = s.host AND event_time >= signed_in_at - INTERVAL 5 MINUTE AND event_time < signed_in_at
GROUP BY ALL
