-- uses: siem_normalize_stream, siem_correlate_stream
SELECT 'db' AS origin, event_time, rule, severity, user_name AS actor,
    rule IN (
        'TABLE_DUMP', 'UNAUTHORIZED_DDL', 'HIGH_QUERY_VOLUME', 'DB_RECON', 'HIGH_ROWS_RETURNED', 'MULTI_TABLE_ACCESS'
    ) AS known
FROM siem_normalize_stream WHERE source_type = 'db'
UNION ALL
SELECT 'incident', tick, rule, severity, ip, rule IN ('RECON_TO_EXFIL', 'MULTI_SOURCE_CRITICAL', 'SUSTAINED_ATTACK')
FROM siem_correlate_stream
