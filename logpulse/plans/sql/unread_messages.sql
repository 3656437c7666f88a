-- uses: messages, positions
SELECT topic, partition_id, msg_offset, received_at, msg_key, payload
FROM messages LEFT JOIN (FROM positions WHERE consumer_group = 'monitor') USING (topic, partition_id)
WHERE start_offset IS NULL OR msg_offset >= start_offset
