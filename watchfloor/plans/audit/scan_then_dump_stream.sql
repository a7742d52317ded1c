-- uses: audited_statements, complete_requests
WITH dumps AS (
    SELECT DISTINCT msg_partition, msg_offset, event_time AS dump_time, ip_source AS ip, user_db
    FROM audited_statements WHERE unfiltered_select AND len(sensitive) > 0 AND ip_source <> ''
)
SELECT d.*, count(*) AS scans, min(event_time) AS first_scan, max(event_time) AS last_scan
FROM dumps d JOIN complete_requests r
    ON r.ip = d.ip AND watched_path AND event_time >= dump_time - INTERVAL 5 MINUTE AND event_time < dump_time
GROUP BY ALL
