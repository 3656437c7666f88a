-- uses: requests
SELECT *, CASE WHEN firing = lag(firing, 1, false) OVER (ORDER BY window_end) THEN NULL
               WHEN firing THEN 'raised' ELSE 'cleared' END AS change
FROM (
    SELECT window_end, count(*) AS requests, count(*) FILTER (status >= 500) AS server_errors,
           server_errors / count(*) AS error_rate, server_errors * 20 > count(*) AS firing
    FROM (SELECT status, arrival_minute + to_minutes(unnest([1, 2, 3, 4, 5])) AS window_end FROM requests)
    GROUP BY window_end
)
