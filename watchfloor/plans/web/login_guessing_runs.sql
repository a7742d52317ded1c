-- uses: complete_requests
WITH attempts AS (
    SELECT ip, event_time, status IN (401, 403) AS refused, row_number() OVER sequence AS turn,
        lag(refused) OVER sequence AND event_time <= lag(event_time) OVER sequence + INTERVAL 60 SECOND AS goes_on,
        lead(status) OVER sequence BETWEEN 200 AND 399
            AND lead(event_time) OVER sequence <= event_time + INTERVAL 60 SECOND AS then_got_in
    FROM complete_requests
    WHERE method = 'POST' AND path IN ('/login', '/admin/', '/wp-login.php')
    WINDOW sequence AS (PARTITION BY ip ORDER BY event_time, received_at, msg_partition, msg_offset)
), numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY ip ORDER BY turn) AS run
    FROM attempts WHERE refused
)
SELECT ip, min(event_time) AS first_failure, max(event_time) AS last_failure, count(*) AS failures,
    bool_or(then_got_in IS TRUE) AS succeeded
FROM numbered GROUP BY ip, run HAVING failures >= 10
