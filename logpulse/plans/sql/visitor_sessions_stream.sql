-- uses: requests
SELECT device_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS requests,
       count(*) FILTER (status >= 400) AS errors, count(DISTINCT ip) AS ips
FROM (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY device_id ORDER BY ts) AS visit
    FROM (
        SELECT device_id, ts, ip, status, epoch(ts) - lag(epoch(ts)) OVER (PARTITION BY device_id ORDER BY ts) AS pause
        FROM requests WHERE device_id NOT IN ('-', '')
    )
)
GROUP BY device_id, visit
