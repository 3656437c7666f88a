-- uses: messages, consumed
SELECT commit_id, consumer_group, c.topic, c.partition_id, committed_at, max(msg_offset) + 1 AS log_end,
       coalesce(log_end - committed_offset, 0) AS lag,
       coalesce(epoch_us(committed_at) - epoch_us(min(received_at) FILTER (msg_offset >= committed_offset)), 0) / 1e6
           AS lag_seconds
FROM consumed c
LEFT JOIN messages m ON m.topic = c.topic AND m.partition_id = c.partition_id AND received_at <= committed_at
GROUP BY commit_id, consumer_group, c.topic, c.partition_id, committed_at, committed_offset
