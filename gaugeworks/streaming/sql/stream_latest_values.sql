-- uses: stored_readings
WITH instants AS (
    SELECT tag_id, min(reading_id) AS reading_id, ts, arg_min(value, reading_id) AS value
    FROM stored_readings
    WHERE tag_id IS NOT NULL AND isfinite(value) AND quality = 'saudavel'
    GROUP BY tag_id, ts
)
SELECT *, lead(ts) OVER newest AS previous_ts, lead(value) OVER newest AS previous_value
FROM instants
WINDOW newest AS (PARTITION BY tag_id ORDER BY ts DESC)
QUALIFY row_number() OVER newest = 1
