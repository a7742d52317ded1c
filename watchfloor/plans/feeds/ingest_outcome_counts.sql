-- uses: access_log_ingest, checked_messages
WITH outcomes AS (
    SELECT 'access_log' AS origin, log_file AS feed, ip IS NOT NULL AS taken, false AS broken
    FROM access_log LEFT JOIN access_log_ingest USING (log_file, line_no)
    UNION ALL
    SELECT 'siem_messages', topic,
        reason IS NULL AND (
            topic IN ('security-alerts', 'db-alerts', 'wazuh-alerts')
            OR topic = 'web-logs' AND try_cast(body ->> '$.status' AS BIGINT) >= 400
        ),
        reason IS NOT NULL
    FROM checked_messages
)
SELECT origin, feed, count(*) FILTER (taken) AS accepted, count(*) FILTER (taken IS NOT TRUE AND NOT broken) AS skipped,
    count(*) FILTER (broken) AS failed, count(*) AS total
FROM outcomes GROUP BY origin, feed
