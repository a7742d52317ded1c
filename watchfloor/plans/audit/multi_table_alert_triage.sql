-- uses: audited_statements, db_alerts_backfill
WITH habits AS (
    SELECT DISTINCT user_db, event_time::DATE AS day, unnest(names) AS name FROM audited_statements
), profiled AS (
    SELECT window_start, a.user_db, table_names, coalesce(list(name) FILTER (name IS NOT NULL), []) AS profile
    FROM db_alerts_backfill a LEFT JOIN habits h ON h.user_db = a.user_db AND h.day < a.window_start::DATE
    WHERE rule = 'MULTI_TABLE_ACCESS' GROUP BY ALL
)
SELECT window_start, user_db, table_names,
    coalesce(array_to_string([t FOR t IN string_split(table_names, ',') IF t NOT IN profile], ','), '') AS new_tables,
    new_tables = '' AS suppressed
FROM profiled
