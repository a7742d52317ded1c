-- uses: clean_samples
WITH panels (panel, metric, topic, reader, orange, red) AS (
    VALUES
        ('web_alerts', 'kafka_topic_partition_current_offset', 'security-alerts', NULL, 10, 50),
        ('db_alerts', 'kafka_topic_partition_current_offset', 'db-alerts', NULL, 10, 50),
        ('web_messages', 'kafka_topic_partition_current_offset', 'web-logs', NULL, NULL, NULL),
        ('db_messages', 'kafka_topic_partition_current_offset', 'db-queries', NULL, NULL, NULL),
        ('web_analyst_lag', 'kafka_consumergroup_lag', 'security-alerts', 'soc-analyst', 5, 20),
        ('db_analyst_lag', 'kafka_consumergroup_lag', 'db-alerts', 'db-analyst', 5, 20),
        ('web_processor_lag', 'kafka_consumergroup_lag', 'web-logs', 'log-processor', 100, 500),
        ('db_monitor_lag', 'kafka_consumergroup_lag', 'db-queries', 'db-monitor', 50, 200)
)
SELECT panel, ts, sum(s.value) AS value,
    CASE WHEN sum(s.value) >= red THEN 'red' WHEN sum(s.value) >= orange THEN 'orange' ELSE 'green' END AS band
FROM clean_samples s JOIN panels USING (metric, topic)
WHERE reader IS NULL OR reader = consumergroup
GROUP BY panel, ts, orange, red
