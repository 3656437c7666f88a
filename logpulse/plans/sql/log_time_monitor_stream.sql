-- uses: requests
SELECT * EXCLUDE (xs), percentile_of(xs, 0.99) AS pen99th, percentile_of(xs, 0.5) AS pen50th
FROM (
    SELECT log_minute AS time, count(*) AS pv_minute, count(*) FILTER (status >= 400) AS errs_minute,
           count(DISTINCT device_id) AS uv_minute, count(DISTINCT ip) FILTER (frequency > 50) AS abnormal_ips,
           list_sort(list(latency) FILTER (latency IS NOT NULL)) AS xs
    FROM (SELECT *, count(*) OVER (PARTITION BY log_minute, ip) AS frequency FROM requests WHERE abs(delay) <= 120)
    GROUP BY 1
)
