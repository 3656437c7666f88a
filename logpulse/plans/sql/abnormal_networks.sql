-- uses: requests, addresses
SELECT time, prefix || '.0/24' AS network, sum(hits)::BIGINT AS frequency, count(*) AS addresses,
       max(hits) AS top_frequency, max(hits) <= 50 AS spread
FROM (
    SELECT log_minute AS time, prefix, ip_num, count(*) AS hits
    FROM requests JOIN addresses USING (ip) WHERE ip_num IS NOT NULL GROUP BY ALL
)
GROUP BY 1, 2 HAVING frequency > 50
