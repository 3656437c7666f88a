-- uses: lines
SELECT *, date_trunc('minute', received_at) AS arrival_minute, date_trunc('minute', ts) AS log_minute,
       (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay
FROM lines WHERE feed = 'broker' AND is_request
