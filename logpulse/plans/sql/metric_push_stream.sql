-- uses: arrival_summary, arrival_latency, offences
SELECT 'ngxmaster' AS endpoint, metric, epoch(time)::BIGINT AS timestamp, 60 AS step, value::DOUBLE AS value,
       'GAUGE' AS counter_type, '_Minute' AS tags
FROM (
    SELECT time, 'pv_min' AS metric, pv_minute AS value FROM arrival_summary
    UNION ALL SELECT time, 'errcounts', errs_minute FROM arrival_summary
    UNION ALL SELECT time, 'uv_Min', uv_minute FROM arrival_summary
    UNION ALL SELECT time, 'abnormalIPCounts', count(ip) FROM arrival_minutes LEFT JOIN offences USING (time) GROUP BY 1
    UNION ALL SELECT arrival_minute, 'errs' || status, count(*) FROM requests WHERE status >= 400 GROUP BY ALL
    UNION ALL SELECT * FROM arrival_latency UNPIVOT (value FOR metric IN (pen99th, pen95th, pen75th, pen50th))
)
