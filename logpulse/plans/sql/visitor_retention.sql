-- uses: history
WITH seen AS (
    SELECT day, device_id, min(day) OVER (PARTITION BY device_id) AS cohort_day
    FROM history WHERE device_id NOT IN ('-', '')
)
SELECT cohort_day, (day - cohort_day)::INTEGER AS days_later, count(DISTINCT device_id) AS visitors, cohort_size,
       visitors / cohort_size AS retention
FROM seen JOIN (SELECT cohort_day, count(DISTINCT device_id) AS cohort_size FROM seen GROUP BY 1) USING (cohort_day)
GROUP BY cohort_day, days_later, cohort_size
