-- uses: lines
SELECT host, hour, sum(a)::BIGINT AS file_lines, sum(b)::BIGINT AS stream_lines,
       sum(greatest(a - b, 0))::BIGINT AS lost, sum(greatest(b - a, 0))::BIGINT AS extra
FROM (
    SELECT host, trim(line, E' \t\r\n') AS text, CASE WHEN is_request THEN date_trunc('hour', ts) END AS hour,
           count(*) FILTER (feed = 'file') AS a,
           count(DISTINCT (topic, partition_id, msg_offset)) FILTER (feed = 'broker') AS b
    FROM lines WHERE line IS NOT NULL AND host IN (SELECT host FROM log_files)
    GROUP BY ALL
)
GROUP BY host, hour
