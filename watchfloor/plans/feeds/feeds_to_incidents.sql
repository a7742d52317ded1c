-- uses: local_events
WITH seen AS (
    SELECT *, date_trunc('minute', event_time) + to_minutes(age) AS tick, severity IN ('HIGH', 'CRITICAL') AS serious
    FROM local_events, generate_series(1, 5) AS ages (age)
)
SELECT tick, 'RECON_TO_EXFIL' AS rule, '' AS ip, 'CRITICAL' AS severity, count(*) AS event_count
FROM seen WHERE (source_type, seen.rule) IN (('security', 'SUSPICIOUS_PATH'), ('db', 'TABLE_DUMP'))
GROUP BY tick HAVING bool_or(source_type = 'security' AND ip_source <> '') AND bool_or(source_type = 'db')
UNION ALL
SELECT tick, 'MULTI_SOURCE_CRITICAL', '', 'CRITICAL', count(*)
FROM seen WHERE age <= 2 AND source_type IN ('security', 'db') AND severity = 'CRITICAL'
GROUP BY tick HAVING count(DISTINCT source_type) = 2
UNION ALL
SELECT tick, 'SUSTAINED_ATTACK', ip_source, 'HIGH', count(*)
FROM seen WHERE age <= 3 AND source_type = 'security' AND serious AND ip_source <> ''
GROUP BY tick, ip_source HAVING count(DISTINCT rule) >= 3
UNION ALL
SELECT tick, 'WAZUH_LATERAL_MOVE', ip_source, 'CRITICAL', count(*)
FROM seen WHERE source_type = 'wazuh' AND rule = 'WAZUH_5720' AND ip_source <> '' AND host <> ''
GROUP BY tick, ip_source HAVING count(DISTINCT host) >= 2
UNION ALL
SELECT tick, 'WAZUH_FIM_CRITICAL', '', 'HIGH', count(*)
FROM seen WHERE source_type = 'wazuh' AND rule IN ('WAZUH_550', 'WAZUH_553') AND serious
GROUP BY tick HAVING bool_or(host <> '')
