-- uses: lines
SELECT *, date_trunc('minute', ts) AS time FROM lines WHERE feed = 'file' AND is_request
