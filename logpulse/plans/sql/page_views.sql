-- uses: requests
SELECT log_minute AS time, count(*) AS pv FROM requests GROUP BY ALL
