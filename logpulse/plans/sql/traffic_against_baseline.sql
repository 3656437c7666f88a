-- uses: history, day_minutes
WITH hours AS (
    SELECT time AS hour, count(ts) AS requests
    FROM day_minutes LEFT JOIN history ON date_trunc('hour', ts) = time
    WHERE minute(time) = 0 GROUP BY time
)
SELECT *, CASE WHEN baseline IS NULL THEN NULL WHEN requests > 2 * baseline THEN 'high'
               WHEN 2 * requests < baseline THEN 'low' ELSE 'normal' END AS state
FROM (
    SELECT *, (
        SELECT CASE WHEN count(*) >= 3 THEN median(earlier.requests) END FROM hours earlier
        WHERE hour(earlier.hour) = hour(hours.hour) AND date_diff('day', earlier.hour, hours.hour) BETWEEN 1 AND 7
    ) AS baseline
    FROM hours
)
