-- uses: complete_requests
SELECT event_window AS window_start, event_window + INTERVAL 10 SECOND AS window_end, count(*) AS requests_total,
    count(DISTINCT ip) AS unique_ips, count(*) FILTER (status >= 400) AS http_errors
FROM complete_requests
WHERE regexp_full_match(ts, '\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}')
    AND abs(epoch_us(try_strptime(ts, '%d/%b/%Y:%H:%M:%S %z')) - epoch_us(received_at)) <= 120000000
GROUP BY event_window
