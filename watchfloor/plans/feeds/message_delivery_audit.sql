WITH messages AS (
    SELECT 'siem_messages' AS feed, topic, msg_partition, msg_offset FROM siem_messages
    UNION ALL SELECT 'web_requests', '', msg_partition, msg_offset FROM web_requests
    UNION ALL SELECT 'shop_messages', '', msg_partition, msg_offset FROM shop_messages
    UNION ALL SELECT 'sql_audit', '', msg_partition, msg_offset FROM sql_audit
    UNION ALL SELECT 'host_alerts', '', msg_partition, msg_offset FROM host_alerts
), steps AS (
    SELECT *, greatest(
        msg_offset - lag(msg_offset) OVER (PARTITION BY feed, topic, msg_partition ORDER BY msg_offset) - 1, 0
    ) AS gap
    FROM messages
)
SELECT feed, topic, msg_partition, count(*) AS deliveries, count(*) - count(DISTINCT msg_offset) AS redelivered,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, sum(gap)::BIGINT AS missing,
    count(*) FILTER (gap > 0) AS gaps, max(gap) AS longest_gap
FROM steps GROUP BY ALL
