-- uses: file_requests
SELECT host, date_trunc('hour', ts) AS hour, count(*) AS requests, count(*) FILTER (len(attempts) >= 2) AS retried,
       count(*) FILTER (is_timed) AS timed, coalesce(sum(latency) FILTER (is_timed), 0) AS latency_seconds,
       coalesce(sum(list_sum(attempts)) FILTER (is_timed), 0) AS backend_seconds,
       backend_seconds / nullif(latency_seconds, 0) AS backend_share
FROM (SELECT *, latency IS NOT NULL AND len(attempts) >= 1 AS is_timed FROM file_requests)
GROUP BY 1, 2
