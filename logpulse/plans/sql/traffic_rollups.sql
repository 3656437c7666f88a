-- uses: history
SELECT * EXCLUDE (xs), percentile_of(xs, 0.99) AS pen99th, percentile_of(xs, 0.95) AS pen95th,
       percentile_of(xs, 0.75) AS pen75th, percentile_of(xs, 0.5) AS pen50th
FROM (
    SELECT grain, date_trunc(grain, ts + INTERVAL 8 HOUR) - INTERVAL 8 HOUR AS period_start, count(*) AS requests,
           count(*) FILTER (status >= 400) AS errors, count(DISTINCT device_id) AS visitors,
           list_sort(list(latency) FILTER (isfinite(latency))) AS xs
    FROM (SELECT *, unnest(['hour', 'day', 'week', 'month']) AS grain FROM history)
    GROUP BY 1, 2
)
