-- uses: lines
-- Every address text in the data, with its number if it has one.
SELECT ip,
       CASE WHEN regexp_full_match(trim(ip, ' '), '[0-9]+(\.[0-9]+){0,3}') AND list_count(pieces) = len(pieces)
            THEN list_sum([(pieces[i] % 256)::BIGINT << (8 * (4 - i)) FOR i IN [1, 2, 3, 4]])::BIGINT END AS ip_num,
       (ip_num >> 24) || '.' || (ip_num >> 16 & 255) || '.' || (ip_num >> 8 & 255) AS prefix
FROM (
    SELECT ip, [try_cast(piece AS INTEGER) FOR piece IN string_split(trim(ip, ' '), '.')] AS pieces
    FROM (SELECT ip FROM request_history UNION SELECT ip FROM lines WHERE is_request)
)
