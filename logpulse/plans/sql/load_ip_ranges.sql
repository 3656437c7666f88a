-- uses: range_editions
SELECT line_no, ip_begin, ip_end,
       array_to_string([ip_begin >> shift & 255 FOR shift IN [24, 16, 8, 0]], '.') AS begin_text,
       array_to_string([ip_end >> shift & 255 FOR shift IN [24, 16, 8, 0]], '.') AS end_text,
       country, province, location, is_foreign
FROM range_editions WHERE edition = 'current'
