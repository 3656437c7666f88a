-- uses: requests, history
SELECT device_id, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS requests,
       first(ip ORDER BY ts DESC, ip DESC) AS last_ip,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS change
FROM (SELECT device_id, ts, ip, false AS is_new FROM history UNION ALL SELECT device_id, ts, ip, true FROM requests)
GROUP BY device_id
