-- uses: history
SELECT day, ip, count(*) FILTER (rate > 50) AS over_limit, min(ts) FILTER (rate > 50) AS first_ts,
       max(rate) AS peak_rate, max(in_minute) AS peak_minute
FROM (
    SELECT day, ip, ts, count(*) OVER (PARTITION BY ip, date_trunc('minute', ts)) AS in_minute,
           count(*) OVER (PARTITION BY ip ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING) AS rate
    FROM history
)
GROUP BY day, ip HAVING over_limit > 0
