-- uses: history, locations
SELECT * EXCLUDE (xs), requests / sum(requests) OVER (PARTITION BY day) AS share, percentile_of(xs, 0.95) AS pen95th
FROM (
    SELECT day, location, count(*) AS requests, count(*) FILTER (status >= 400) AS errors, count(DISTINCT ip) AS ips,
           count(DISTINCT device_id) AS visitors, list_sort(list(latency) FILTER (isfinite(latency))) AS xs
    FROM history JOIN locations USING (ip) GROUP BY day, location
)
