-- uses: complete_requests
WITH probes AS (SELECT *, status BETWEEN 200 AND 299 AS answered FROM complete_requests WHERE watched_path)
SELECT event_time::DATE AS event_date, path, count(*) AS probes, count(*) FILTER (answered) AS served,
    count(DISTINCT ip) FILTER (answered) AS served_ips,
    coalesce(sum(bytes) FILTER (answered), 0)::BIGINT AS served_bytes, min(event_time) FILTER (answered) AS first_served
FROM probes GROUP BY event_date, path
