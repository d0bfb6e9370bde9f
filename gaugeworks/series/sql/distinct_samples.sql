-- uses: stored_readings
SELECT reading_id, tag_id, ts, value, quality, t.equipment_id, signal_label
FROM stored_readings LEFT JOIN sensor_tags t USING (tag_id)
WHERE tag_id IS NOT NULL AND isfinite(value)
QUALIFY row_number() OVER (PARTITION BY tag_id, ts ORDER BY reading_id) = 1
