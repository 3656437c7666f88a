-- uses: addresses, range_editions
SELECT edition, ip, min(line_no) AS line_no, arg_min(location, line_no) AS location,
       arg_min(is_foreign, line_no) AS is_foreign
FROM addresses JOIN range_editions ON ip_num BETWEEN ip_begin AND ip_end
GROUP BY edition, ip
