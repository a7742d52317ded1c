WITH keyed AS (
    SELECT 'web_requests' AS feed, received_at, msg_partition, coalesce(ip, 'unknown') AS key FROM web_requests
    UNION ALL SELECT 'sql_audit', received_at, msg_partition, coalesce(user_db, 'unknown') FROM sql_audit
), counts AS (
    SELECT feed, date_trunc('minute', received_at AT TIME ZONE 'UTC') AS minute_start, msg_partition, key,
        count(*) AS sent
    FROM keyed GROUP BY ALL
)
SELECT feed, minute_start, msg_partition, sum(sent)::BIGINT AS messages,
    avg(messages) OVER (
        PARTITION BY feed, minute_start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS others_mean,
    first(key ORDER BY sent DESC, key) AS top_key, max(sent) AS top_key_messages
FROM counts GROUP BY feed, minute_start, msg_partition
QUALIFY messages > 2 * others_mean
