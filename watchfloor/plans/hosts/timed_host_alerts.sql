SELECT msg_partition, msg_offset, received_at AT TIME ZONE 'UTC' AS received_at,
    rule.id AS rule_id, rule.level, rule.description, rule.groups,
    data['srcip'] AS ip, agent.name AS host, agent.ip AS host_ip, data['dstuser'] AS account, data['file'] AS file_path,
    coalesce(
        CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:?\d\d)')
            THEN try_cast(timestamp AS TIMESTAMPTZ) END,
        host_alerts.received_at
    ) AT TIME ZONE 'UTC' AS event_time
FROM host_alerts
