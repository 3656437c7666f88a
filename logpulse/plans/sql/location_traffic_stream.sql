-- uses: requests, locations
SELECT arrival_minute AS time, location AS province, count(*) AS uv FROM requests JOIN locations USING (ip) GROUP BY ALL
