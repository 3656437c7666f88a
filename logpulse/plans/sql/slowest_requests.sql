-- uses: history
SELECT day, route, (row_number() OVER (PARTITION BY day, route ORDER BY latency DESC, request_id))::INTEGER AS rank,
       request_id, status, latency
FROM (SELECT DISTINCT * FROM history WHERE isfinite(latency))
QUALIFY rank <= 3
