-- uses: audited_statements
WITH windows AS (
    SELECT event_window, user_db, count(*) AS sent, sum(rows_returned) AS fetched FROM audited_statements GROUP BY ALL
)
SELECT date_trunc('minute', event_window) + to_minutes(ahead) AS tick, user_db, sum(fetched)::BIGINT AS rows_returned,
    sum(sent)::BIGINT AS statements, max(fetched)::BIGINT AS peak_window_rows
FROM windows, generate_series(1, 5) AS minutes (ahead)
GROUP BY tick, user_db HAVING rows_returned > 3000 AND peak_window_rows <= 500
