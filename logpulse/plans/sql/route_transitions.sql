-- uses: history
SELECT route, next_route, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY route) AS share
FROM (
    SELECT route, CASE WHEN lead(ts) OVER steps <= ts + INTERVAL 1800 SECOND THEN lead(route) OVER steps
                       ELSE '(exit)' END AS next_route
    FROM (SELECT DISTINCT * FROM history WHERE device_id NOT IN ('-', ''))
    WINDOW steps AS (PARTITION BY device_id ORDER BY ts, request_id)
)
GROUP BY route, next_route
