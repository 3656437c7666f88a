-- uses: offences
SELECT ip, count(*) AS offences, min(time) AS first_time, max(time) AS last_time,
       sum(frequency)::BIGINT AS offending_requests, max(frequency) AS peak_frequency,
       first(time ORDER BY frequency DESC, time) AS peak_time
FROM offences GROUP BY ip
