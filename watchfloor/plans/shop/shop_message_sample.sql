-- uses: shop_message_decode
SELECT msg_partition, msg_offset, action, page, user_name FROM shop_message_decode WHERE (msg_offset + 1) % 50 = 0
