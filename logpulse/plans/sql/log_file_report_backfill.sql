-- uses: file_requests, locations
SELECT time, pv_minute, errs_minute, uv_minute, percentile_of(xs, 0.99) AS pen99th, percentile_of(xs, 0.5) AS pen50th,
       abnormal_ips, locations
FROM (
    SELECT time, count(*) AS pv_minute, count(*) FILTER (status >= 400) AS errs_minute,
           count(DISTINCT device_id) AS uv_minute, list_sort(list(latency) FILTER (latency IS NOT NULL)) AS xs,
           count(DISTINCT ip) FILTER (frequency > 50) AS abnormal_ips, count(DISTINCT location) AS locations
    FROM (SELECT *, count(*) OVER (PARTITION BY time, ip) AS frequency FROM file_requests) JOIN locations USING (ip)
    GROUP BY time
)
