SELECT * REPLACE (received_at AT TIME ZONE 'UTC' AS received_at),
    coalesce(
        CASE WHEN regexp_full_match(ts, '\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}')
            THEN try_strptime(ts, '%d/%b/%Y:%H:%M:%S %z') END,
        web_requests.received_at
    ) AT TIME ZONE 'UTC' AS event_time
FROM web_requests
