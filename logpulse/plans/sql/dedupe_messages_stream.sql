-- uses: messages
SELECT DISTINCT topic, partition_id, msg_offset, received_at, octet_length(payload)::INTEGER AS payload_bytes
FROM messages
