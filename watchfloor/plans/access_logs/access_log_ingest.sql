WITH matched AS (
    SELECT log_file, line_no, regexp_extract(
        line,
        replace(
            '^[_]*([^_]+) [^_]+ [^_]+ \[([^\]]+)\] "([^_]+) ([^_]+) [^_]+" ([0-9]{3}) (-|[0-9]+) "[^"]*" "([^"]*)"',
            '_', '\t-\r\x{85}\pZ'
        ),
        ['ip', 'time', 'method', 'path', 'status', 'size', 'ua']
    ) AS part
    FROM access_log
)
SELECT log_file, line_no, part.ip,
    CASE WHEN regexp_full_match(part.time, '\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}')
        THEN try_strptime(part.time, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' END AS event_time,
    part.method, part.path, try_cast(part.status AS INT) AS status,
    CASE WHEN part.size = '-' THEN 0 ELSE try_cast(part.size AS BIGINT) END AS bytes, part.ua
FROM matched
WHERE part.ip <> '' AND bytes IS NOT NULL
