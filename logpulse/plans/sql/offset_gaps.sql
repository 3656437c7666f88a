-- uses: messages
SELECT topic, partition_id, msg_offset + 1 AS first_missing, lead(msg_offset) OVER log - 1 AS last_missing,
       last_missing - msg_offset AS missing, received_at AS before_at, lead(received_at) OVER log AS after_at
FROM (SELECT DISTINCT topic, partition_id, msg_offset, received_at FROM messages)
WINDOW log AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing > 0
