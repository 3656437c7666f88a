-- uses: requests
SELECT log_minute AS time, count(*) AS pv_minute, count(*) FILTER (status >= 400) AS errs_minute,
       count(*) FILTER (status = 400) AS errs_400, count(*) FILTER (status = 404) AS errs_404,
       count(*) FILTER (status = 405) AS errs_405, count(*) FILTER (status = 408) AS errs_408,
       count(*) FILTER (status = 499) AS errs_499, count(*) FILTER (status = 502) AS errs_502,
       count(*) FILTER (status = 503) AS errs_503,
       count(*) FILTER (received_at >= log_minute + INTERVAL 1 MINUTE) AS arrived_later
FROM requests GROUP BY 1
