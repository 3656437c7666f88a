-- uses: stretches
SELECT min(border) AS ip_begin, max(border + size - 1) AS ip_end, location
FROM (
    SELECT *, border + size - sum(size) OVER (PARTITION BY location ORDER BY border) AS run
    FROM stretches WHERE line_no = winner
)
GROUP BY location, run
