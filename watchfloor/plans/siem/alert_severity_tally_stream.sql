-- uses: checked_messages
SELECT topic, severity, (
    SELECT count(*) FROM checked_messages m
    WHERE reason IS NULL AND m.topic = topics.topic AND (body ->> '$.severity') = severity
) AS alerts
FROM (VALUES ('security-alerts'), ('db-alerts')) AS topics (topic),
    (VALUES ('CRITICAL'), ('HIGH'), ('MEDIUM'), ('LOW')) AS severities (severity)
