-- uses: history
SELECT hour, (row_number() OVER (PARTITION BY hour ORDER BY requests DESC, ip))::INTEGER AS rank, ip, requests,
       requests / sum(requests) OVER (PARTITION BY hour) AS share
FROM (SELECT date_trunc('hour', ts) AS hour, ip, count(*) AS requests FROM history GROUP BY ALL)
QUALIFY rank <= 10
