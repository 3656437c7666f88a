-- uses: requests
SELECT log_minute AS time, count(*) FILTER (status >= 400) AS errors FROM requests GROUP BY ALL
