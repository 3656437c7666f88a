SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts),
       (make_timestamp(epoch_us(request_history.ts)) + INTERVAL 8 HOUR)::DATE AS day,
       CASE WHEN isfinite(latency) THEN latency END AS finite_latency,
       coalesce(array_to_string([
           CASE WHEN regexp_full_match(segment, '[0-9]+') THEN '{id}' ELSE segment END
           FOR segment IN string_split(string_split(path, '?')[1], '/')
       ], '/'), '-') AS route
FROM request_history
