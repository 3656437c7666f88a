-- uses: requests, locations
SELECT log_minute AS time, location, count(*) AS requests, count(DISTINCT ip) AS distinct_ips
FROM requests JOIN locations USING (ip) GROUP BY ALL
