-- uses: siem_normalize_stream
SELECT grain, date_trunc(grain, event_time)::TIMESTAMP AS bucket_start, source_type, severity, count(*) AS events
FROM siem_normalize_stream, (VALUES ('minute'), ('day')) AS grains (grain)
GROUP BY ALL
