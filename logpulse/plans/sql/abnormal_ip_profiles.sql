-- uses: history, locations
SELECT ip, count(DISTINCT date_trunc('minute', ts)) FILTER (in_minute > 50) AS abnormal_minutes, count(*) AS requests,
       count(*) FILTER (status >= 400) AS errors, count(DISTINCT device_id) AS devices, count(DISTINCT path) AS paths,
       first(path ORDER BY on_path DESC, path) FILTER (path IS NOT NULL) AS top_path, location, abusive
FROM (
    SELECT *, count(*) OVER (PARTITION BY ip, date_trunc('minute', ts)) AS in_minute,
           count(*) OVER (PARTITION BY ip, path) AS on_path
    FROM history
)
JOIN locations USING (ip)
LEFT JOIN (SELECT * FROM ip_verdicts QUALIFY verdict_id = max(verdict_id) OVER (PARTITION BY ip)) USING (ip)
GROUP BY ip, location, abusive HAVING abnormal_minutes > 0
