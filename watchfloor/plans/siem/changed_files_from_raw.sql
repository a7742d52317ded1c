-- uses: siem_normalize_stream
WITH tampering AS (
    SELECT *, raw ->> '$.data.file' AS file_path, raw ->> '$.data.sha1_after' AS digest
    FROM siem_normalize_stream WHERE source_type = 'wazuh' AND rule IN ('WAZUH_550', 'WAZUH_553')
)
SELECT host, file_path, count(*) FILTER (rule = 'WAZUH_550') AS changes,
    count(*) FILTER (rule = 'WAZUH_553') AS deletions, min(event_time) AS first_seen, max(event_time) AS last_seen,
    first(digest ORDER BY event_time DESC, digest DESC) FILTER (rule = 'WAZUH_550' AND digest IS NOT NULL)
        AS last_digest
FROM tampering WHERE file_path <> '' GROUP BY host, file_path
