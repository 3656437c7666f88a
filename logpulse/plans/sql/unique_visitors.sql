-- uses: requests
SELECT log_minute AS time, count(DISTINCT device_id) AS uv FROM requests GROUP BY ALL
