-- uses: audited_statements
SELECT msg_partition, msg_offset, event_time, user_db, query_type, rows_returned,
    coalesce(array_to_string(names, ','), '') AS table_names, unfiltered_select, is_ddl, catalog_access
FROM audited_statements
