-- uses: requests, arrival_minutes
SELECT time, pv_minute, abnormal_ips, percentile_of(xs, 0.999) AS percentile_1, percentile_of(xs, 0.9) AS percentile_2,
       percentile_of(xs, 0.25) AS percentile_3, percentile_of(xs, 0) AS percentile_4
FROM (
    SELECT time, count(ts) AS pv_minute, count(DISTINCT ip) FILTER (frequency > 20) AS abnormal_ips,
           list_sort(list(backend_time) FILTER (backend_time IS NOT NULL)) AS xs
    FROM arrival_minutes LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY arrival_minute, ip) AS frequency FROM requests WHERE len(f) >= 14
    ) ON arrival_minute = time
    GROUP BY time
)
