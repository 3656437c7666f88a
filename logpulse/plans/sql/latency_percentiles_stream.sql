-- uses: arrival_latency
SELECT * FROM arrival_latency
