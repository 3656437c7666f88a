-- uses: requests
SELECT log_minute AS time, ip, count(*) AS frequency FROM requests GROUP BY ALL HAVING frequency > 50
