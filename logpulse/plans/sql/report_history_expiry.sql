-- uses: history
WITH minutes AS (
    SELECT minute, day > max(day) OVER () - 7 AS kept, count(*) AS pv, count(*) FILTER (status >= 400) AS errs,
           count(DISTINCT device_id) AS uv, count(DISTINCT ip) FILTER (frequency > 50) AS abnormal,
           list_sort(list(finite_latency) FILTER (finite_latency IS NOT NULL)) AS xs
    FROM (SELECT *, date_trunc('minute', ts) AS minute, count(*) OVER (PARTITION BY minute, ip) AS frequency FROM history)
    GROUP BY minute, day
)
SELECT CASE WHEN kept THEN 'minute' ELSE 'hour' END AS grain,
       CASE WHEN kept THEN minute ELSE date_trunc('hour', minute) END AS time,
       count(*) AS minutes, sum(pv)::BIGINT AS requests, sum(errs)::BIGINT AS errors,
       sum(abnormal)::BIGINT AS abnormal_rows, max(pv) AS peak_pv, max(uv) AS peak_uv,
       max(percentile_of(xs, 0.99)) AS peak_pen99th
FROM minutes
GROUP BY 1, 2
