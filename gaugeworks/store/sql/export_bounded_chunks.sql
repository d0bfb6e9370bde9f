-- uses: stored_readings
WITH routed AS (
    SELECT coalesce(segment, 'unknown') AS segment, reading_id, ts
    FROM stored_readings LEFT JOIN sensor_tags USING (tag_id)
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY segment ORDER BY reading_id) AS place FROM routed
)
SELECT segment, (place + 49999) // 50000 AS chunk_no, count(*) AS n_rows,
    min(reading_id) AS first_reading_id, max(reading_id) AS last_reading_id,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM placed
GROUP BY ALL
