-- uses: history, winners
SELECT prefix || '.0/24' AS network, count(*) AS requests, count(DISTINCT ip_num) AS addresses,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM history JOIN addresses USING (ip)
WHERE ip_num IS NOT NULL AND ip NOT IN (SELECT ip FROM winners WHERE edition = 'current')
GROUP BY 1
