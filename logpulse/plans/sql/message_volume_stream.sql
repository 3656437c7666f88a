-- uses: messages
SELECT time, count(topic) AS messages, count(topic) - count(payload) AS null_payloads,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM (
    SELECT unnest(generate_series(
        time_bucket(INTERVAL 30 SECOND, min(received_at)), max(received_at), INTERVAL 30 SECOND)) AS time
    FROM messages
) LEFT JOIN messages ON time_bucket(INTERVAL 30 SECOND, received_at) = time
GROUP BY time
