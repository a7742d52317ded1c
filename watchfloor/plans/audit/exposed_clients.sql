-- uses: audited_statements, db_alerts_backfill
WITH suspects AS (
    SELECT user_db, event_time,
        regexp_extract(text, $$(numero_client) BETWEEN '([^']*)' AND '([^']*)'$$, ['found', 'low', 'high']) AS bounds
    FROM audited_statements s SEMI JOIN db_alerts_backfill a
        ON a.user_db = s.user_db AND a.window_start = s.event_window
        AND a.rule IN ('HIGH_ROWS_RETURNED', 'HIGH_QUERY_VOLUME')
    WHERE bounds['found'] <> ''
)
SELECT c.id AS client_id, count(*) AS suspect_reads, count(DISTINCT user_db) AS accounts, min(event_time) AS first_read,
    (SELECT count(*) FROM paiements p WHERE p.client_id = c.id) AS payments,
    (SELECT coalesce(sum(valeur), 0) FROM contrats k WHERE k.client_id = c.id)::DECIMAL(28, 2) AS contract_value
FROM client_accounts c JOIN suspects ON numero_client BETWEEN bounds.low AND bounds.high
GROUP BY c.id
