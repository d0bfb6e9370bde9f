-- uses: parsed_readings, stored_readings
WITH pool AS (
    SELECT tag_id, ts, value, batch_id, row_seq FROM parsed_readings WHERE value IS NOT NULL
    UNION ALL BY NAME
    SELECT tag_id, ts, value, reading_id FROM stored_readings WHERE isfinite(value)
)
SELECT tag_id, ts, count(batch_id) AS n_staged, count(reading_id) AS n_stored,
    count(DISTINCT value) AS n_values, min(value) AS min_value, max(value) AS max_value,
    arg_min(value, reading_id) AS stored_value,
    first(value ORDER BY batch_id DESC NULLS LAST, row_seq DESC) AS latest_value
FROM pool
WHERE tag_id IS NOT NULL AND ts IS NOT NULL
GROUP BY tag_id, ts
HAVING n_staged > 0 AND n_values > 1
