WITH texts AS (
    SELECT *, try(decode(msg_value)) AS text FROM shop_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS body FROM texts
)
SELECT msg_partition, msg_offset, received_at AT TIME ZONE 'UTC' AS received_at,
    coalesce(nullif(decode(msg_key), ''), 'unknown') AS user_name,
    body ->> '$.event_id' AS event_id, body ->> '$.session_id' AS session_id,
    body ->> '$.page' AS page, body ->> '$.action' AS action,
    coalesce(try_cast(body ->> '$.price' AS DECIMAL(18, 2)), 0) AS price,
    coalesce(
        CASE WHEN regexp_full_match(body ->> '$.ts', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:?\d\d)')
            THEN try_cast(body ->> '$.ts' AS TIMESTAMPTZ) END,
        objects.received_at
    ) AT TIME ZONE 'UTC' AS event_time
FROM objects
WHERE json_type(body) = 'OBJECT' AND (body ->> '$.action') IS NOT NULL
    AND coalesce(json_type(body, '$.price'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
