-- uses: audited_statements, db_alerts_backfill
WITH alerts AS (
    SELECT DISTINCT window_start, window_end, rule, severity, user_db, query_head FROM db_alerts_backfill
), numbered AS (
    SELECT *, row_number() OVER () AS number FROM audited_statements
)
SELECT window_start, window_end, rule, severity, user_db, coalesce(ip_source, '') AS ip, query_head,
    count(*) AS statements, sum(rows_returned)::BIGINT AS rows_returned,
    coalesce(array_to_string(list_sort(list_distinct(flatten(list(sensitive)))), ','), '') AS table_names
FROM alerts JOIN numbered USING (user_db)
WHERE window_start = event_window AND coalesce(query_head = left(text, 120), true) AND CASE rule
    WHEN 'TABLE_DUMP' THEN unfiltered_select AND len(sensitive) > 0
    WHEN 'UNAUTHORIZED_DDL' THEN is_ddl
    WHEN 'DB_RECON' THEN catalog_access
    WHEN 'HIGH_ROWS_RETURNED' THEN rows_returned <> 0
    WHEN 'MULTI_TABLE_ACCESS' THEN len(sensitive) > 0
    ELSE true
END
GROUP BY window_start, window_end, rule, severity, user_db, ip, query_head, if(query_head IS NULL, 0, number)
