SELECT topic, partition_id, max(msg_offset) AS processed_offset, max(msg_offset) + 1 AS resume_offset
FROM log_messages GROUP BY ALL
