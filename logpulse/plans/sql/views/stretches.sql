-- uses: range_editions
-- Every stretch between two neighbouring range borders, once per range that contains it.
WITH clipped AS (
    SELECT line_no, location, greatest(ip_begin, 0) AS low, least(ip_end, 4294967295) AS high
    FROM range_editions WHERE edition = 'current' AND low <= high
), borders AS (
    SELECT border, lead(border) OVER (ORDER BY border) - border AS size
    FROM (SELECT low AS border FROM clipped UNION SELECT high + 1 FROM clipped)
)
SELECT border, size, line_no, location,
       min(line_no) OVER (PARTITION BY border) AS winner,
       arg_min(location, line_no) OVER (PARTITION BY border) AS winning_location
FROM borders JOIN clipped ON border BETWEEN low AND high
