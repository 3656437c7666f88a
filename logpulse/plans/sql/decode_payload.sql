-- uses: messages
SELECT topic, partition_id, msg_offset, line FROM messages WHERE payload IS NOT NULL
