-- uses: clean_samples
WITH silences AS (
    SELECT metric, labels, ts AS last_seen, lead(ts) OVER (PARTITION BY metric, labels ORDER BY ts) AS resumed_at,
        epoch_us(coalesce(resumed_at, max(ts) OVER ())) - epoch_us(ts) AS micros
    FROM clean_samples
)
SELECT * EXCLUDE (micros), micros // 1000000 AS silent_seconds FROM silences WHERE micros > 60000000
