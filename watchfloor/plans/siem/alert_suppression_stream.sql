-- uses: siem_normalize_stream
WITH RECURSIVE serious AS (
    SELECT struct_pack(source_type, rule, ip_source, user_name, host) AS kind, received_at
    FROM siem_normalize_stream WHERE severity IN ('HIGH', 'CRITICAL')
), notified AS (
    SELECT kind, min(received_at) AS notified_at FROM serious GROUP BY kind
    UNION ALL
    SELECT kind, min(received_at) FROM notified JOIN serious USING (kind)
    WHERE received_at >= notified_at + INTERVAL 5 MINUTE GROUP BY kind
)
SELECT unnest(kind), notified_at, count(*) - 1 AS suppressed
FROM notified JOIN serious USING (kind)
WHERE received_at >= notified_at AND received_at < notified_at + INTERVAL 5 MINUTE
GROUP BY kind, notified_at
