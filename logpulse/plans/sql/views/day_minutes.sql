-- uses: history
SELECT day, unnest(range(day - INTERVAL 8 HOUR, day + INTERVAL 16 HOUR, INTERVAL 1 MINUTE)) AS time
FROM (SELECT DISTINCT day FROM history)
