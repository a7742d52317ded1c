-- uses: timed_host_alerts
WITH RECURSIVE critical AS (
    SELECT ip, host_ip FROM timed_host_alerts WHERE level >= 10 AND ip <> '' AND host_ip <> '' AND ip <> host_ip
), links AS (
    SELECT ip, host_ip AS other FROM critical UNION SELECT host_ip, ip FROM critical
), reachable AS (
    SELECT ip, other FROM links UNION SELECT r.ip, l.other FROM reachable r JOIN links l ON l.ip = r.other
)
SELECT ip, min(other) AS campaign, count(*) AS campaign_size,
    (SELECT count(*) FROM links l WHERE l.ip = r.ip) AS neighbours
FROM reachable r GROUP BY ip
