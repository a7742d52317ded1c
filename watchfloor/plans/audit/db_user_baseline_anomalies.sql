-- uses: audited_statements
WITH volumes AS (
    SELECT event_window AS window_start, user_db, sum(rows_returned)::BIGINT AS volume,
        event_window < '2025-03-02 12:00:00' AS trains
    FROM audited_statements GROUP BY ALL
), own AS (
    SELECT user_db, median(volume::DOUBLE) AS middle, mad(volume::DOUBLE) AS deviation
    FROM volumes WHERE trains GROUP BY user_db HAVING count(*) >= 10
), pooled AS (
    SELECT median(volume::DOUBLE) AS middle, mad(volume::DOUBLE) AS deviation FROM volumes WHERE trains
)
SELECT window_start, user_db, volume, coalesce(own.middle, pooled.middle) AS baseline,
    greatest(coalesce(own.deviation, pooled.deviation), 10) AS spread, own.middle IS NOT NULL AS own_baseline,
    (volume - baseline) / spread AS score
FROM volumes LEFT JOIN own USING (user_db), pooled
WHERE NOT trains AND score > 10
