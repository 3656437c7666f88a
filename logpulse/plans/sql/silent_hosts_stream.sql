-- uses: messages
SELECT host, last_heard, lead(last_heard) OVER (PARTITION BY host ORDER BY last_heard) AS heard_again,
       (epoch_us(coalesce(heard_again, max(last_heard) OVER ())) - epoch_us(last_heard)) / 1e6 AS silent_seconds
FROM (SELECT DISTINCT coalesce(host, '-') AS host, received_at AS last_heard FROM messages)
QUALIFY silent_seconds > 300
