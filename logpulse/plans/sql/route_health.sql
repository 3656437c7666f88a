-- uses: history
SELECT * EXCLUDE (xs), percentile_of(xs, 0.99) AS pen99th, percentile_of(xs, 0.5) AS pen50th
FROM (
    SELECT day, coalesce(method, '-') AS method, route, count(*) AS requests,
           count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
           count(*) FILTER (status >= 500) AS server_errors, count(DISTINCT device_id) AS visitors,
           list_sort(list(latency) FILTER (isfinite(latency))) AS xs
    FROM history GROUP BY 1, 2, 3
)
