-- uses: winners
SELECT request_id, ip, line_no, location, is_foreign
FROM request_history LEFT JOIN (FROM winners WHERE edition = 'current') USING (ip)
