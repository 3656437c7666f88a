-- uses: history
SELECT day, status, count(*) AS errors, count(*) FILTER (is_retried) AS retried,
       count(*) FILTER (is_retried AND next_status < 400) AS recovered
FROM (
    SELECT day, status, lead(ts) OVER calls <= ts + INTERVAL 60 SECOND AS is_retried,
           lead(status) OVER calls AS next_status
    FROM (SELECT DISTINCT * FROM history WHERE device_id NOT IN ('-', '') AND method IS NOT NULL AND path IS NOT NULL)
    WINDOW calls AS (PARTITION BY device_id, method, path ORDER BY ts, request_id)
)
WHERE status >= 400
GROUP BY day, status
