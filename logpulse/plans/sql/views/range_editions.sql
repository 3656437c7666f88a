SELECT edition, line_no, try_cast(f[1] AS BIGINT) AS ip_begin, try_cast(f[2] AS BIGINT) AS ip_end,
       CASE f[3] WHEN '*' THEN 'unknown_country' ELSE f[3] END AS country,
       CASE f[5] WHEN '*' THEN 'unknown_proc' ELSE f[5] END AS province,
       CASE country WHEN '中国' THEN province ELSE country END AS location,
       country <> '中国' AS is_foreign
FROM (
    SELECT *, string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' ') AS f
    FROM (SELECT 'current' AS edition, * FROM ip_range_lines UNION ALL SELECT 'next', * FROM ip_range_lines_next)
)
WHERE len(f) >= 5 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
  AND ip_begin IS NOT NULL AND ip_end IS NOT NULL
