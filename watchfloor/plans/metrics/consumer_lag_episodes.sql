-- uses: clean_samples
WITH marked AS (
    SELECT *, min(ts) FILTER (value < 100) OVER (PARTITION BY labels ORDER BY ts DESC) AS recovered_at
    FROM clean_samples WHERE metric = 'kafka_consumergroup_lag'
)
SELECT labels, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS samples, max(value) AS peak_lag, recovered_at
FROM marked WHERE value >= 100 GROUP BY labels, recovered_at
