-- uses: messages
SELECT 'broker' AS feed, topic || '/' || partition_id AS source, msg_offset AS position, host, line
FROM messages WHERE payload IS NOT NULL
UNION ALL SELECT 'file', file_name, line_no, host, line FROM log_files
