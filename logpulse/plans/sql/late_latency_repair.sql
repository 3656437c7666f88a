-- uses: requests
SELECT time, CASE WHEN timely IS NULL THEN 'insert' ELSE 'update' END AS action, late_requests,
       percentile_of(timely, 0.99) AS old_pen99th, percentile_of(timely, 0.5) AS old_pen50th,
       percentile_of(xs, 0.99) AS pen99th, percentile_of(xs, 0.95) AS pen95th,
       percentile_of(xs, 0.75) AS pen75th, percentile_of(xs, 0.5) AS pen50th
FROM (
    SELECT log_minute AS time, count(*) FILTER (delay > 120) AS late_requests, list_sort(list(latency)) AS xs,
           list_sort(list(latency) FILTER (delay <= 120)) AS timely
    FROM requests WHERE latency IS NOT NULL GROUP BY 1
)
WHERE late_requests > 0
