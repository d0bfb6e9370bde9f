-- uses: stored_readings
SELECT reading_id, tag_id, ts, value, asset_id, equipment_id, quality,
    if(tag_id IS NULL, 1, count(*) OVER copies) AS n_copies
FROM stored_readings
WINDOW copies AS (PARTITION BY tag_id, ts)
QUALIFY tag_id IS NULL OR reading_id = min(reading_id) OVER copies
