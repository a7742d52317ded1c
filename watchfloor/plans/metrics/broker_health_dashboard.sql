-- uses: clean_samples
WITH latest AS (
    SELECT metric, labels, max(ts) AS ts, arg_max(value, ts) * if(metric LIKE '%idlepercent', 100, 1) AS value
    FROM clean_samples GROUP BY metric, labels
)
SELECT *, CASE metric
    WHEN 'kafka_brokers' THEN if(value >= 1, 'green', 'red')
    WHEN 'kafka_server_kafkaserver_brokerstate' THEN if(value >= 3, 'green', 'red')
    WHEN 'kafka_server_replicamanager_underreplicatedpartitions' THEN if(value >= 1, 'red', 'green')
    WHEN 'kafka_network_socketserver_networkprocessoravgidlepercent'
        THEN if(value >= 70, 'green', if(value >= 30, 'orange', 'red'))
    WHEN 'kafka_server_metadataloader_currentcontrollerid' THEN 'green'
    WHEN 'kafka_server_replicamanager_partitioncount' THEN 'green'
    WHEN 'kafka_server_replicamanager_leadercount' THEN 'green'
    END AS band
FROM latest WHERE band IS NOT NULL
