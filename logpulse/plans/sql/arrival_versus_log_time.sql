-- uses: requests
SELECT time, coalesce(by_arrival, 0) AS by_arrival, coalesce(by_log_time, 0) AS by_log_time,
       coalesce(moved_in, 0) AS moved_in, coalesce(moved_out, 0) AS moved_out
FROM (
    SELECT arrival_minute AS time, count(*) AS by_arrival, count(*) FILTER (arrival_minute <> log_minute) AS moved_in
    FROM requests GROUP BY 1
) FULL JOIN (
    SELECT log_minute AS time, count(*) AS by_log_time, count(*) FILTER (arrival_minute <> log_minute) AS moved_out
    FROM requests GROUP BY 1
) USING (time)
