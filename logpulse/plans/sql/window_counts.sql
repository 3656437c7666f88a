-- uses: requests
SELECT log_minute AS time, status, count(*) AS requests FROM requests GROUP BY ALL
