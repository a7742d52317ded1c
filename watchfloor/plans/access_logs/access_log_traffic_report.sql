-- uses: access_log_ingest
WITH requests AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, event_time) AS window_start
    FROM access_log_ingest WHERE event_time IS NOT NULL
), suspicious AS (
    SELECT DISTINCT ip FROM requests GROUP BY window_start, ip HAVING count(*) > 50
), kept AS (
    SELECT path, count(*) AS hits FROM requests GROUP BY window_start, path
    QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY hits DESC, path) <= 5
)
SELECT 'summary' AS section, 'windows' AS item, count(DISTINCT window_start) AS amount,
    NULL::DOUBLE AS mib, NULL::DOUBLE AS share_pct
FROM requests
UNION ALL SELECT 'summary', 'requests', count(*), NULL, NULL FROM requests
UNION ALL
SELECT 'summary', 'bytes', coalesce(sum(bytes), 0)::BIGINT, coalesce(sum(bytes), 0) / 1048576, NULL FROM requests
UNION ALL SELECT 'summary', 'suspicious_ips', count(*), NULL, NULL FROM suspicious
UNION ALL
SELECT 'status', (status // 100) || 'xx', count(*), NULL, 100 * count(*) / sum(count(*)) OVER ()
FROM requests GROUP BY 2
UNION ALL SELECT 'method', method, count(*), NULL, 100 * count(*) / sum(count(*)) OVER () FROM requests GROUP BY 2
UNION ALL (SELECT 'top_path', path, sum(hits)::BIGINT, NULL, NULL FROM kept GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL SELECT 'suspicious_ip', ip, NULL, NULL, NULL FROM suspicious
