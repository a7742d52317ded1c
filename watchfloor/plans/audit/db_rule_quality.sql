-- uses: audited_statements, db_alerts_backfill
WITH cases AS (
    SELECT event_window AS window_start, user_db, bool_or(scenario <> 'normal') AS attack
    FROM audited_statements WHERE scenario IS NOT NULL GROUP BY ALL
), raised AS (
    SELECT window_start, user_db, rule, true AS flagged FROM db_alerts_backfill
    UNION SELECT window_start, user_db, 'ANY', true FROM db_alerts_backfill
), rules (rule) AS (
    VALUES ('TABLE_DUMP'), ('UNAUTHORIZED_DDL'), ('HIGH_QUERY_VOLUME'), ('DB_RECON'), ('HIGH_ROWS_RETURNED'),
        ('MULTI_TABLE_ACCESS'), ('ANY')
)
SELECT rule,
    count(*) FILTER (flagged AND attack) AS true_positives,
    count(*) FILTER (flagged AND NOT attack) AS false_positives,
    count(*) FILTER (flagged IS NULL AND attack) AS false_negatives,
    count(*) FILTER (flagged IS NULL AND NOT attack) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS alert_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS alert_recall
FROM rules LEFT JOIN cases ON true LEFT JOIN raised USING (window_start, user_db, rule)
GROUP BY rule
