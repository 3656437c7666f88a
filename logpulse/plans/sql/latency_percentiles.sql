-- uses: requests
SELECT time, percentile_of(xs, 0.99) AS pen99th, percentile_of(xs, 0.95) AS pen95th,
       percentile_of(xs, 0.75) AS pen75th, percentile_of(xs, 0.5) AS pen50th
FROM (SELECT log_minute AS time, list_sort(list(latency)) AS xs FROM requests WHERE latency IS NOT NULL GROUP BY 1)
