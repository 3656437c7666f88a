-- uses: messages
-- Every message and file line with its parsed values, and whether it is a request.
SELECT *, coalesce(has_method AND len(f) >= 13 AND ts IS NOT NULL, false) AS is_request
FROM (
    SELECT *,
           contains(line, 'GET') OR contains(line, 'POST') AS has_method,
           CASE WHEN regexp_full_match(f[2],
                    '\d\d/[A-Za-z]{3}/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]((0\d|1[0-7])[0-5]\d|1800)')
                    AND f[2][8:11] <> '0000'
                THEN make_timestamp(epoch_us(try_strptime(f[2], '%d/%b/%Y:%H:%M:%S %z'))) END AS ts,
           f[1] AS ip,
           [word FOR word IN string_split(f[3], ' ') IF word <> ''][1] AS method,
           [word FOR word IN string_split(f[3], ' ') IF word <> ''][2] AS path,
           CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN try_cast(f[5] AS INTEGER) END AS status,
           f[8] AS device_id,
           [CASE WHEN regexp_full_match(item, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(try_cast(item AS DOUBLE)) THEN item::DOUBLE END
            FOR item IN [f[13], f[14]] || [trim(part, E' \t\r\n') FOR part IN string_split(coalesce(f[14], ''), ',')]
           ] AS numbers,
           numbers[1] AS latency,
           numbers[2] AS backend_time,
           [attempt FOR attempt IN numbers[3:] IF attempt IS NOT NULL] AS attempts
    FROM (
        SELECT *, [trim(field, E' \t\r\n') FOR field IN string_split(line, '^^A')] AS f
        FROM (SELECT 'broker' AS feed, * FROM messages UNION ALL BY NAME SELECT 'file' AS feed, * FROM log_files)
    )
)
