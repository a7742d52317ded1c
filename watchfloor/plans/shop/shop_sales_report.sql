-- uses: shop_message_decode, shop_window_stats_stream
SELECT 'summary' AS section, 1 AS place, NULL::VARCHAR AS action, NULL::TIMESTAMP AS window_start,
    count(*) AS windows, coalesce(sum(events_total), 0)::BIGINT AS events, NULL::BIGINT AS unique_users,
    coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue, NULL::DOUBLE AS share_pct
FROM shop_window_stats_stream
UNION ALL BY NAME
SELECT 'actions' AS section, (row_number() OVER (ORDER BY count(*) DESC, action))::INT AS place, action,
    count(*) AS events, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM shop_message_decode GROUP BY action
UNION ALL BY NAME
SELECT 'latest' AS section, (row_number() OVER (ORDER BY window_start DESC))::INT AS place, window_start,
    events_total AS events, unique_users, revenue
FROM shop_window_stats_stream QUALIFY place <= 10
