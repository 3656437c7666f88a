-- uses: requests
SELECT * EXCLUDE (xs), percentile_of(xs, 0.5) AS delay_p50, percentile_of(xs, 0.99) AS delay_p99, xs[-1] AS delay_max
FROM (
    SELECT coalesce(host, '-') AS host, count(*) AS requests, count(*) FILTER (delay < 0) AS early,
           count(*) FILTER (delay > 120) AS late, list_sort(list(delay)) AS xs
    FROM requests GROUP BY 1
)
