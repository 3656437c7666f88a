-- uses: messages
SELECT unnest(generate_series(date_trunc('minute', min(received_at)), max(received_at), INTERVAL 1 MINUTE)) AS time
FROM messages
