-- uses: history, day_minutes
SELECT day, time, coalesce(uv_minute, 0) AS uv_minute,
       (sum(coalesce(arrivals, 0)) OVER (PARTITION BY day ORDER BY time))::BIGINT AS uv
FROM day_minutes
LEFT JOIN (SELECT date_trunc('minute', ts) AS time, count(DISTINCT device_id) AS uv_minute FROM history GROUP BY 1)
    USING (time)
LEFT JOIN (
    SELECT time, count(*) AS arrivals
    FROM (SELECT date_trunc('minute', min(ts)) AS time FROM history GROUP BY day, device_id) GROUP BY time
) USING (time)
