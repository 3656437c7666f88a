-- uses: history
SELECT day, count(DISTINCT device_id) AS visitors, count(DISTINCT device_id) FILTER (day = first_day) AS new_visitors,
       visitors - new_visitors AS returning_visitors,
       (SELECT count(DISTINCT device_id) FROM history WHERE day BETWEEN seen.day - 6 AND seen.day) AS visitors_7d
FROM (SELECT day, device_id, min(day) OVER (PARTITION BY device_id) AS first_day FROM history) seen
GROUP BY day
