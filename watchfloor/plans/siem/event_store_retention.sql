-- uses: siem_normalize_stream
WITH days AS (
    SELECT event_time::DATE AS event_date, DATE '2025-03-03' - event_date AS age, count(*) AS events
    FROM siem_normalize_stream GROUP BY event_date
)
SELECT event_date,
    CASE WHEN age <= 0 THEN 'hot' WHEN age = 1 THEN 'warm' WHEN age <= 3 THEN 'cold' ELSE 'expired' END AS tier,
    events AS events_before, if(age <= 3, events, 0) AS events_after
FROM days
