-- uses: checked_messages
SELECT topic, msg_partition, msg_offset, received_at, reason, raw AS payload
FROM checked_messages WHERE reason IS NOT NULL
