-- uses: shop_message_decode
WITH carts AS (
    SELECT c.* FROM shop_message_decode c SEMI JOIN shop_message_decode v
        ON v.session_id = c.session_id AND v.action = 'view' AND v.event_time < c.event_time
    WHERE c.action = 'add_to_cart'
), purchases AS (
    SELECT p.* FROM shop_message_decode p SEMI JOIN carts c
        ON c.session_id = p.session_id AND c.event_time < p.event_time
    WHERE p.action = 'purchase'
), sessions AS (
    SELECT session_id, min(event_time)::DATE AS session_date, bool_or(action = 'view') AS has_view
    FROM shop_message_decode WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT session_date, count(*) AS sessions, count(*) FILTER (has_view) AS viewed,
    count(*) FILTER (session_id IN (SELECT session_id FROM carts)) AS carted,
    count(bought) AS purchased, purchased / nullif(viewed, 0) AS conversion
FROM sessions LEFT JOIN (SELECT DISTINCT session_id, true AS bought FROM purchases) USING (session_id)
GROUP BY session_date
