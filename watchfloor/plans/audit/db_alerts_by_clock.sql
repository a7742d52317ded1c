-- uses: audited_statements
WITH placed AS (
    SELECT *, 'event' AS clock, event_window AS window_start FROM audited_statements
    UNION ALL
    SELECT *, 'arrival', time_bucket(INTERVAL 10 SECOND, received_at) FROM audited_statements
), activity AS (
    SELECT clock, window_start, user_db, count(*) AS statements, sum(rows_returned)::BIGINT AS rows_returned,
        list_sort(list_distinct(flatten(list(sensitive)))) AS sensitive
    FROM placed GROUP BY ALL
), alerts AS (
    SELECT clock, window_start, 'TABLE_DUMP' AS rule, 'CRITICAL' AS severity, user_db,
        array_to_string(sensitive, ',') AS table_names, left(text, 120) AS query_head,
        NULL::BIGINT AS statements, NULL::BIGINT AS rows_returned
    FROM placed WHERE unfiltered_select AND len(sensitive) > 0
    UNION ALL
    SELECT clock, window_start, 'UNAUTHORIZED_DDL', 'CRITICAL', user_db, NULL, left(text, 120), NULL, NULL
    FROM placed WHERE is_ddl AND user_db <> 'dba_user'
    UNION ALL
    SELECT clock, window_start, 'DB_RECON', 'HIGH', user_db, NULL, left(text, 120), NULL, NULL
    FROM placed WHERE catalog_access AND user_db <> 'dba_user'
    UNION ALL
    SELECT clock, window_start, 'HIGH_QUERY_VOLUME', 'HIGH', user_db, NULL, NULL, statements, NULL
    FROM activity WHERE statements > 30
    UNION ALL
    SELECT clock, window_start, 'HIGH_ROWS_RETURNED', 'HIGH', user_db, NULL, NULL, NULL, rows_returned
    FROM activity WHERE rows_returned > 500
    UNION ALL
    SELECT clock, window_start, 'MULTI_TABLE_ACCESS', 'MEDIUM', user_db, array_to_string(sensitive, ','),
        NULL, NULL, NULL
    FROM activity WHERE len(sensitive) >= 3
)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, * EXCLUDE (window_start) FROM alerts
