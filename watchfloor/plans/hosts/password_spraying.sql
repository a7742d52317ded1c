WITH messages AS (
    SELECT DISTINCT ON (msg_partition, msg_offset) * FROM host_alerts
    UNION ALL SELECT DISTINCT ON (msg_partition, msg_offset) * FROM sign_in_alerts
), attempts AS (
    SELECT data['srcip'] AS ip, data['dstuser'] AS account, nullif(agent.name, '') AS host,
        rule.id IN ('5720', '90105') AS success,
        date_trunc('minute', coalesce(
            CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:?\d\d)')
                THEN try_cast(timestamp AS TIMESTAMPTZ) END,
            received_at
        ) AT TIME ZONE 'UTC') + to_minutes(unnest(generate_series(1, 30))) AS tick
    FROM messages WHERE rule.id IN ('5503', '5700', '5710', '5720', '90105') AND ip <> '' AND account <> ''
), judged AS (
    SELECT *, count(*) OVER tries <= 3 AND NOT bool_or(success) OVER tries AS sprayed
    FROM attempts WINDOW tries AS (PARTITION BY tick, ip, account)
)
SELECT tick, ip, count(DISTINCT account) FILTER (sprayed) AS accounts, count(*) FILTER (sprayed) AS failures,
    count(DISTINCT host) FILTER (sprayed) AS hosts, count(DISTINCT account) FILTER (success) AS entered_accounts
FROM judged GROUP BY tick, ip HAVING accounts >= 10 AND hosts >= 2
