-- uses: reading_intervals
SELECT tag_id, since AS gap_start, ts AS gap_end, micros / 1e6 AS gap_seconds,
    usual / 1e6 AS usual_seconds
FROM reading_intervals
WHERE micros > 3 * usual
