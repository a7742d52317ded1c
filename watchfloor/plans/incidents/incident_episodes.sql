-- uses: siem_correlate_stream
WITH marked AS (
    SELECT *, tick - lag(tick) OVER (PARTITION BY rule, ip ORDER BY tick) > INTERVAL 1 MINUTE AS opens
    FROM siem_correlate_stream
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY rule, ip ORDER BY tick) AS episode FROM marked
)
SELECT rule, ip, min(tick) AS first_tick, max(tick) AS last_tick, severity, count(*) AS firings,
    max(event_count) AS peak_event_count, first(tick ORDER BY event_count DESC, tick) AS peak_tick
FROM numbered GROUP BY rule, ip, severity, episode
