-- uses: siem_normalize_stream
WITH events AS (
    SELECT * EXCLUDE (tags, raw) RENAME (rule AS event_rule, severity AS event_severity) FROM siem_normalize_stream
), named AS (
    SELECT 'RECON_TO_EXFIL' AS rule, 'CRITICAL' AS severity, 5 AS minutes, '' AS ip, * FROM events
    WHERE (source_type, event_rule) IN (('security', 'SUSPICIOUS_PATH'), ('db', 'TABLE_DUMP'))
    UNION ALL
    SELECT 'MULTI_SOURCE_CRITICAL', 'CRITICAL', 2, '', * FROM events
    WHERE source_type IN ('security', 'db') AND event_severity = 'CRITICAL'
    UNION ALL
    SELECT 'SUSTAINED_ATTACK', 'HIGH', 3, ip_source, * FROM events
    WHERE source_type = 'security' AND event_severity IN ('HIGH', 'CRITICAL') AND ip_source <> ''
    UNION ALL
    SELECT 'WAZUH_LATERAL_MOVE', 'CRITICAL', 5, ip_source, * FROM events
    WHERE source_type = 'wazuh' AND event_rule = 'WAZUH_5720' AND ip_source <> '' AND host <> ''
    UNION ALL
    SELECT 'WAZUH_FIM_CRITICAL', 'HIGH', 5, '', * FROM events
    WHERE source_type = 'wazuh' AND event_rule IN ('WAZUH_550', 'WAZUH_553') AND event_severity IN ('HIGH', 'CRITICAL')
)
SELECT date_trunc('minute', event_time) + to_minutes(unnest(generate_series(1, minutes))) AS tick, * FROM named
