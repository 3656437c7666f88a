-- uses: positions
SELECT consumer_group, topic, partition_id, basis, start_offset, start_offset <> wanted AS was_reset,
       count(*) FILTER (msg_offset >= start_offset) AS messages,
       coalesce(sum(bytes) FILTER (msg_offset >= start_offset), 0)::BIGINT AS payload_bytes
FROM positions
JOIN (SELECT DISTINCT topic, partition_id, msg_offset, octet_length(payload) AS bytes FROM log_messages)
    USING (topic, partition_id)
GROUP BY ALL
