-- uses: requests
SELECT time, count(*) FILTER (frequency > 50) AS abnormal_ips
FROM (SELECT log_minute AS time, ip, count(*) AS frequency FROM requests GROUP BY ALL)
GROUP BY time
