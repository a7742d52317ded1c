-- uses: shop_message_decode
SELECT msg_partition, msg_offset, event_id, user_name, action, price, event_time
FROM shop_message_decode
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id, CASE WHEN event_id IS NULL THEN [msg_partition, msg_offset] END
    ORDER BY received_at, msg_partition, msg_offset
)
