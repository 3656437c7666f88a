-- uses: requests
SELECT log_minute AS time, count(*) FILTER (NOT kept) AS removed, count(*) FILTER (kept) AS pv_minute,
       count(*) FILTER (kept AND status >= 400) AS errs_minute, count(DISTINCT device_id) FILTER (kept) AS uv_minute
FROM (SELECT *, count(*) OVER (PARTITION BY log_minute, ip) <= 50 AS kept FROM requests)
GROUP BY 1
