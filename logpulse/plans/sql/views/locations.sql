-- uses: winners
SELECT ip, coalesce(location, 'unknown') AS location
FROM addresses LEFT JOIN (FROM winners WHERE edition = 'current') USING (ip)
