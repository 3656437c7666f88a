-- uses: messages
SELECT date_trunc('minute', received_at) AS time, count(*) AS messages, count(*) - count(payload) AS null_payloads,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM messages GROUP BY 1
