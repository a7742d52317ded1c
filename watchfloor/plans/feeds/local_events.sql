-- uses: web_alerts_by_ip, db_alerts_backfill, timed_web_rows, timed_host_alerts
-- The wording of the alerts' descriptions is not fixed, so it is null here.
WITH mapped AS (
    SELECT window_start AS event_time, 'security' AS source_type, severity, rule, NULL::VARCHAR AS description,
        ip AS ip_source, '' AS user_name, '' AS host, 'web,soc' AS tags
    FROM web_alerts_by_ip
    UNION ALL
    SELECT window_start, 'db', severity, rule, NULL, '', user_db, 'postgres-lab',
        concat_ws(',', 'database,dlp', table_names)
    FROM db_alerts_backfill
    UNION ALL
    SELECT event_time, 'web', if(status >= 500, 'HIGH', 'MEDIUM'), 'HTTP_' || status,
        concat(method, ' ', path, ' -> ', status), coalesce(ip, ''), '', '', concat('web,http,', lower(method))
    FROM timed_web_rows WHERE status >= 400
    UNION ALL
    SELECT event_time, 'wazuh',
        CASE WHEN level >= 10 THEN 'CRITICAL' WHEN level >= 7 THEN 'HIGH' WHEN level >= 4 THEN 'MEDIUM' ELSE 'INFO' END,
        'WAZUH_' || coalesce(rule_id, 'UNKNOWN'), coalesce(description, ''), coalesce(ip, host_ip, ''),
        coalesce(account, ''), coalesce(host, ''), array_to_string(['wazuh', 'hids'] || coalesce(groups, []), ',')
    FROM timed_host_alerts
)
SELECT *, event_time::DATE AS event_date FROM mapped
