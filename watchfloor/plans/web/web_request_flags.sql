-- uses: complete_requests
SELECT msg_partition, msg_offset, event_time, ip, path, status, ua, watched_path,
    coalesce(array_to_string(scanners, ','), '') AS scanners
FROM complete_requests r
WHERE watched_path OR len(r.scanners) > 0
