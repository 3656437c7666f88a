-- uses: addresses
SELECT request_id, ip, ip_num, prefix || '.' || (ip_num & 255) AS ip_text FROM request_history JOIN addresses USING (ip)
