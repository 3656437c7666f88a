-- uses: history
SELECT time, status, count(*) AS errors, requests, count(*) / requests AS share
FROM (SELECT date_trunc('minute', ts) AS time, status, count(*) OVER (PARTITION BY time) AS requests FROM history)
WHERE status >= 400
GROUP BY time, status, requests
