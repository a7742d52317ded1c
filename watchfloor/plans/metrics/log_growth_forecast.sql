-- uses: clean_samples
WITH marked AS (
    SELECT *, value < lag(value) OVER (PARTITION BY metric, labels ORDER BY ts) AS dropped
    FROM clean_samples WHERE starts_with(metric, 'kafka_log_log_size')
), fitted AS (
    SELECT *, max(ts) OVER series AS last_ts, epoch(ts - last_ts) AS seconds FROM marked
    WINDOW series AS (PARTITION BY metric, labels)
    QUALIFY ts >= max(ts) FILTER (dropped IS NOT FALSE) OVER series
)
SELECT metric, labels, last_ts, count(*) AS samples,
    CASE WHEN samples > 1 THEN regr_slope(value, seconds) END AS bytes_per_second,
    avg(value) + bytes_per_second * (86400 - avg(seconds)) AS forecast_bytes
FROM fitted GROUP BY metric, labels, last_ts
