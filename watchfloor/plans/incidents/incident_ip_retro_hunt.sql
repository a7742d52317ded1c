-- uses: siem_correlate_stream, access_log_ingest
WITH suspects AS (SELECT ip, min(tick) AS first_incident FROM siem_correlate_stream WHERE ip <> '' GROUP BY ip)
SELECT ip, first_incident, count(line_no) AS requests, count(*) FILTER (status BETWEEN 200 AND 299) AS served,
    coalesce(sum(bytes) FILTER (status BETWEEN 200 AND 299), 0)::BIGINT AS served_bytes,
    count(*) FILTER (event_time < first_incident) AS earlier_requests, min(event_time) AS first_request
FROM suspects LEFT JOIN access_log_ingest USING (ip)
GROUP BY ip, first_incident
