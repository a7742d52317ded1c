WITH texts AS (
    SELECT * REPLACE (received_at AT TIME ZONE 'UTC' AS received_at), try(decode(msg_value)) AS raw FROM siem_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(raw) THEN raw::JSON END AS body FROM texts
)
SELECT *, CASE
    WHEN topic NOT IN ('security-alerts', 'db-alerts', 'web-logs', 'wazuh-alerts') THEN NULL
    WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
    WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
    WHEN topic = 'db-alerts' AND json_type(body, '$.tables') NOT IN ('NULL', 'ARRAY')
        OR topic = 'web-logs' AND json_type(body, '$.status') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        OR topic = 'wazuh-alerts' AND (
            json_type(body, '$.rule') NOT IN ('NULL', 'OBJECT')
            OR json_type(body, '$.agent') NOT IN ('NULL', 'OBJECT')
            OR json_type(body, '$.data') NOT IN ('NULL', 'OBJECT')
            OR json_type(body, '$.rule.level') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
            OR json_type(body, '$.rule.groups') NOT IN ('NULL', 'ARRAY')
        ) THEN 'wrong_type'
    END AS reason
FROM objects
