-- uses: lines
SELECT topic, partition_id, msg_offset,
       CASE WHEN payload IS NULL THEN 'null_payload' WHEN NOT has_method THEN 'no_method'
            WHEN len(f) < 13 THEN 'too_few_fields' WHEN ts IS NULL THEN 'bad_time'
            WHEN status IS NULL THEN 'bad_status' WHEN latency IS NULL THEN 'bad_latency' END AS reason,
       len(f)::INTEGER AS field_count, is_request AS counted
FROM lines WHERE feed = 'broker' AND reason IS NOT NULL
