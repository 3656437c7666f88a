-- uses: arrival_summary
SELECT * FROM arrival_summary
