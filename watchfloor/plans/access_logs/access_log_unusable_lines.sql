-- uses: access_log_ingest
SELECT log_file, line_no, line, if(ip IS NULL, 'malformed', 'unreadable_time') AS reason
FROM access_log LEFT JOIN access_log_ingest USING (log_file, line_no)
WHERE event_time IS NULL
