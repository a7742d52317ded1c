WITH filled AS (
    SELECT msg_partition, msg_offset, received_at AT TIME ZONE 'UTC' AS received_at, ip_source, scenario, duration_ms,
        coalesce(user_db, 'unknown') AS user_db, coalesce(rows_returned, 0) AS rows_returned,
        coalesce(query_text, '') AS text, lower(text) AS lowered,
        coalesce(query_type, upper(regexp_extract(text, '[^\t-\r\x{85}\pZ]+'))) AS query_type,
        regexp_extract_all(lowered, '[^\t-\r\x{85}\pZ()]+') AS tokens,
        ['from', 'join', 'into', 'update', 'table'] AS keywords,
        coalesce(
            CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:?\d\d)')
                THEN try_cast(ts AS TIMESTAMPTZ) END,
            sql_audit.received_at
        ) AT TIME ZONE 'UTC' AS event_time
    FROM sql_audit
), named AS (
    SELECT *, list_sort(list_distinct([
        name FOR name IN [trim(tokens[i + 1], ',;') FOR i IN range(1, len(tokens)) IF tokens[i] IN keywords]
        IF regexp_full_match(name, '[\pL_][\pL\p{Nd}_]*') AND name NOT IN keywords
    ])) AS names
    FROM filled
)
SELECT * EXCLUDE (tokens, keywords), time_bucket(INTERVAL 10 SECOND, event_time) AS event_window,
    [name FOR name IN names IF name IN ('clients', 'contrats', 'employes', 'paiements')] AS sensitive,
    contains(lowered, 'select *') AND NOT contains(lowered, 'where') AS unfiltered_select,
    query_type IN ('CREATE', 'DROP', 'ALTER', 'GRANT', 'REVOKE', 'COPY') AS is_ddl,
    regexp_matches(lowered, 'information_schema|pg_catalog|pg_roles|pg_tables|pg_user') AS catalog_access
FROM named
