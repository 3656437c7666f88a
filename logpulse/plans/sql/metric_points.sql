-- uses: file_requests
WITH minutes AS (
    SELECT time, count(*) AS requests, count(*) FILTER (status >= 400) AS errors, count(DISTINCT device_id) AS visitors,
           count(DISTINCT ip) FILTER (frequency > 50) AS abnormal,
           count(DISTINCT device_id) FILTER (time = first_of_day) AS new_visitors,
           list_sort(list(latency) FILTER (latency IS NOT NULL)) AS xs
    FROM (
        SELECT *, count(*) OVER (PARTITION BY time, ip) AS frequency,
               min(time) OVER (PARTITION BY device_id, (time + INTERVAL 8 HOUR)::DATE) AS first_of_day
        FROM file_requests
    )
    GROUP BY time
)
SELECT time, 'requests' AS job, 'pv_min' AS metric, requests::DOUBLE AS value FROM minutes
UNION ALL SELECT time, 'requests', 'errcounts', errors FROM minutes
UNION ALL SELECT time, 'requests', 'uv_Min', visitors FROM minutes
UNION ALL SELECT time, 'requests', 'errs' || status, count(*) FROM file_requests WHERE status >= 400 GROUP BY ALL
UNION ALL SELECT time, 'abnormal', 'abnormalIPCounts', abnormal FROM minutes
UNION ALL SELECT time, 'visitors', 'uvTotal',
                 sum(new_visitors) OVER (PARTITION BY (time + INTERVAL 8 HOUR)::DATE ORDER BY time) FROM minutes
UNION ALL SELECT time, 'latency', 'pen99th', percentile_of(xs, 0.99) FROM minutes WHERE xs IS NOT NULL
UNION ALL SELECT time, 'latency', 'pen95th', percentile_of(xs, 0.95) FROM minutes WHERE xs IS NOT NULL
UNION ALL SELECT time, 'latency', 'pen75th', percentile_of(xs, 0.75) FROM minutes WHERE xs IS NOT NULL
UNION ALL SELECT time, 'latency', 'pen50th', percentile_of(xs, 0.5) FROM minutes WHERE xs IS NOT NULL
