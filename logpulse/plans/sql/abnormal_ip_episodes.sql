-- uses: requests
SELECT ip, min(time) AS first_time, max(time) AS last_time, count(*) AS minutes, sum(frequency)::BIGINT AS requests,
       sum(errors)::BIGINT AS errors, max(frequency) AS peak_frequency
FROM (
    SELECT *, time - to_minutes(row_number() OVER (PARTITION BY ip ORDER BY time)) AS run
    FROM (
        SELECT ip, log_minute AS time, count(*) AS frequency, count(*) FILTER (status >= 400) AS errors
        FROM requests GROUP BY 1, 2 HAVING frequency > 50
    )
)
GROUP BY ip, run
