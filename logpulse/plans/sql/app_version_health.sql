-- uses: requests
SELECT * EXCLUDE (xs), percentile_of(xs, 0.95) AS pen95th
FROM (
    SELECT coalesce(nullif([word[4:] FOR word IN words IF starts_with(word, 'os/')][1], ''), '-') AS os,
           coalesce(nullif([word[12:] FOR word IN words IF starts_with(word, 'appversion/')][1], ''), '-')
               AS app_version,
           count(*) AS requests, count(*) FILTER (status >= 400) AS errors, count(DISTINCT device_id) AS visitors,
           count(DISTINCT device_id) FILTER (status >= 400) AS affected_visitors,
           list_sort(list(latency) FILTER (latency IS NOT NULL)) AS xs
    FROM (SELECT *, string_split(f[11], ' ') AS words FROM requests)
    GROUP BY 1, 2
)
