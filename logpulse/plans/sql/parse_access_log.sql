-- uses: requests
SELECT topic, partition_id, msg_offset, received_at, ts, ip, method, path, status, device_id, latency FROM requests
