-- uses: timed_host_alerts
WITH RECURSIVE hops AS (
    SELECT * FROM timed_host_alerts WHERE rule_id = '5720' AND ip <> '' AND host_ip <> '' AND ip <> host_ip
), trails AS (
    SELECT h.host_ip, h.event_time, 1 AS length FROM hops h ANTI JOIN timed_host_alerts a ON a.host_ip = h.ip
    UNION
    SELECT h.host_ip, h.event_time, length + 1
    FROM trails t JOIN hops h ON h.ip = t.host_ip AND h.event_time > t.event_time
)
SELECT host_ip, min(event_time) AS first_reached, min(length) AS fewest_hops FROM trails GROUP BY host_ip
