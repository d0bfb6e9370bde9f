-- uses: stored_readings
WITH routed AS (
    SELECT r.*, coalesce(t.segment, 'unknown') AS segment,
        t.tag_id IS NULL
            OR r.asset_id IS DISTINCT FROM a.asset_id
            OR r.equipment_id IS DISTINCT FROM e.equipment_id AS has_unknown_id
    FROM stored_readings r
    LEFT JOIN sensor_tags t ON t.tag_id = r.tag_id
    LEFT JOIN assets a ON a.asset_id = r.asset_id
    LEFT JOIN equipment e ON e.equipment_id = r.equipment_id
), chunked AS (
    SELECT *, (row_number() OVER (PARTITION BY segment ORDER BY reading_id) - 1) // 50000 AS chunk
    FROM routed
)
SELECT reading_id, segment, strftime(ts, '%Y-%m') AS month, ts, value,
    asset_id, equipment_id, tag_id, nullif(quality, '') AS quality
FROM chunked
WHERE tag_id IS NOT NULL
QUALIFY NOT bool_or(has_unknown_id) OVER (PARTITION BY segment, chunk)
