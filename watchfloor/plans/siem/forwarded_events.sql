-- uses: checked_messages
WITH sound AS (
    SELECT * FROM checked_messages WHERE reason IS NULL
), mapped AS (
    SELECT body ->> '$.window_start' AS iso_time, NULL AS log_time, 'security' AS source_type,
        body ->> '$.severity' AS severity, body ->> '$.rule' AS rule, body ->> '$.description' AS description,
        body ->> '$.ip' AS ip_source, NULL AS user_name, NULL AS host, ['web', 'soc'] AS tags, raw, received_at
    FROM sound WHERE topic = 'security-alerts'
    UNION ALL
    SELECT body ->> '$.window_start', NULL, 'db', body ->> '$.severity', body ->> '$.rule', body ->> '$.description',
        NULL, body ->> '$.user_db', 'postgres-lab', ['database', 'dlp'] || (body ->> '$.tables[*]'), raw, received_at
    FROM sound WHERE topic = 'db-alerts'
    UNION ALL
    SELECT NULL, body ->> '$.ts', 'web', if(status >= 500, 'HIGH', 'MEDIUM'), 'HTTP_' || status,
        concat(body ->> '$.method', ' ', body ->> '$.path', ' -> ', status), body ->> '$.ip', NULL, NULL,
        ['web', 'http', lower(coalesce(body ->> '$.method', ''))], raw, received_at
    FROM (SELECT *, try_cast(body ->> '$.status' AS BIGINT) AS status FROM sound WHERE topic = 'web-logs')
    WHERE status >= 400
    UNION ALL
    SELECT body ->> '$.timestamp', NULL, 'wazuh',
        CASE WHEN level >= 10 THEN 'CRITICAL' WHEN level >= 7 THEN 'HIGH' WHEN level >= 4 THEN 'MEDIUM' ELSE 'INFO' END,
        'WAZUH_' || coalesce(body ->> '$.rule.id', 'UNKNOWN'), body ->> '$.rule.description',
        coalesce(body ->> '$.data.srcip', body ->> '$.agent.ip'), body ->> '$.data.dstuser', body ->> '$.agent.name',
        ['wazuh', 'hids'] || (body ->> '$.rule.groups[*]'), raw, received_at
    FROM (SELECT *, try_cast(body ->> '$.rule.level' AS BIGINT) AS level FROM sound WHERE topic = 'wazuh-alerts')
)
SELECT coalesce(
        CASE
            WHEN regexp_full_match(iso_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:?\d\d)')
                THEN try_cast(iso_time AS TIMESTAMPTZ)
            WHEN regexp_full_match(log_time, '\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}')
                THEN try_strptime(log_time, '%d/%b/%Y:%H:%M:%S %z')
        END AT TIME ZONE 'UTC',
        received_at
    ) AS event_time,
    source_type, coalesce(severity, 'MEDIUM') AS severity, coalesce(rule, 'UNKNOWN') AS rule,
    coalesce(description, '') AS description, coalesce(ip_source, '') AS ip_source,
    coalesce(user_name, '') AS user_name, coalesce(host, '') AS host, tags, raw, received_at
FROM mapped
