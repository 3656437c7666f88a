-- uses: history, day_minutes
SELECT day_minutes.day, time, count(ts) AS requests
FROM day_minutes LEFT JOIN history ON date_trunc('minute', ts) = time
GROUP BY ALL
