-- uses: history
WITH weeks AS (
    SELECT route, week, len(xs) AS latencies, percentile_of(xs, 0.95) AS pen95th
    FROM (
        SELECT route, date_trunc('week', day)::DATE AS week, list_sort(list(latency)) AS xs
        FROM history WHERE isfinite(latency) GROUP BY 1, 2
    )
)
SELECT weeks.*, earlier.pen95th AS previous_pen95th, weeks.pen95th / nullif(earlier.pen95th, 0) AS ratio
FROM weeks LEFT JOIN weeks earlier ON earlier.route = weeks.route AND earlier.week = weeks.week - 7
