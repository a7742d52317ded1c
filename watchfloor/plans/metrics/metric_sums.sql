-- uses: clean_samples
SELECT 'topic_offset' AS panel, coalesce(topic, '') AS label, ts, sum(value) AS value, NULL::VARCHAR AS band
FROM clean_samples WHERE metric = 'kafka_topic_partition_current_offset' GROUP BY 2, 3
UNION ALL
SELECT 'group_lag', coalesce(consumergroup, ''), ts, sum(value), NULL
FROM clean_samples WHERE metric = 'kafka_consumergroup_lag' GROUP BY 2, 3
UNION ALL
SELECT 'total_lag', '', ts, coalesce(sum(value) FILTER (metric = 'kafka_consumergroup_lag'), 0) AS total,
    CASE WHEN total >= 100000 THEN 'red' WHEN total >= 1000 THEN 'orange' ELSE 'green' END
FROM clean_samples GROUP BY ts
