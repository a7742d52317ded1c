-- uses: clean_samples
WITH spans AS (
    SELECT labels, ts, list(value) OVER last_minute AS readings, min(ts) OVER last_minute AS since
    FROM clean_samples WHERE metric = 'kafka_topic_partition_current_offset' AND topic IN ('web-logs', 'db-queries')
    WINDOW last_minute AS (PARTITION BY labels ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING)
)
SELECT labels, ts,
    list_sum([
        if(readings[i + 1] < readings[i], readings[i + 1], readings[i + 1] - readings[i])
        FOR i IN range(1, len(readings))
    ]) / epoch(ts - since) AS rate
FROM spans
