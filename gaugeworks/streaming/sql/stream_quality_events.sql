-- uses: quality_events
SELECT * FROM quality_events
