-- uses: clean_samples
SELECT metric, labels, ts, value FROM clean_samples
WHERE metric = 'kafka_topic_partition_current_offset'
        AND topic IN ('web-logs', 'db-queries', 'security-alerts', 'db-alerts')
    OR metric = 'kafka_consumergroup_lag' AND topic = 'web-logs' AND consumergroup = 'log-processor'
    OR metric = 'kafka_consumergroup_lag' AND topic = 'db-queries' AND consumergroup = 'db-monitor'
    OR regexp_full_match(metric, 'kafka_log_log_size_topic_events_partition_[012]')
