-- uses: shop_message_decode
SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS window_start, window_start + INTERVAL 10 SECOND AS window_end,
    count(*) AS events_total, count(DISTINCT user_name) AS unique_users, sum(price)::DECIMAL(18, 2) AS revenue,
    array_to_string([e.key || '=' || e.value FOR e IN list_sort(map_entries(histogram(action)))], ',') AS by_action
FROM shop_message_decode
GROUP BY window_start
