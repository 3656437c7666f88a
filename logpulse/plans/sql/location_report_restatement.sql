-- uses: history, locations
SELECT day, locations.location AS old_location, coalesce(later.location, 'unknown') AS new_location,
       count(*) AS requests, count(DISTINCT ip) AS ips
FROM history JOIN locations USING (ip) LEFT JOIN (FROM winners WHERE edition = 'next') later USING (ip)
WHERE old_location <> new_location
GROUP BY ALL
