-- uses: history
SELECT date_trunc('hour', second) AS hour, sum(ending)::BIGINT AS requests, max(in_flight) AS peak_in_flight,
       first(second ORDER BY in_flight DESC, second) AS peak_at, max(ending) AS peak_per_second
FROM (
    SELECT last_second - to_seconds(earlier) AS second, count(*) AS in_flight, count(*) FILTER (earlier = 0) AS ending
    FROM (
        SELECT date_trunc('second', ts) AS last_second,
               unnest(generate_series(0, floor(greatest(finite_latency, 0))::BIGINT)) AS earlier
        FROM (SELECT DISTINCT * FROM history)
    )
    GROUP BY 1
)
GROUP BY 1 HAVING requests > 0
