-- uses: history
SELECT request_id, ts, ip, method, path, status, device_id, latency FROM history WHERE status >= 400
