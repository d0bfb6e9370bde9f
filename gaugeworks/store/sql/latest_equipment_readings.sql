-- uses: stored_readings
SELECT r.equipment_id,
    row_number() OVER (PARTITION BY r.equipment_id ORDER BY ts DESC, reading_id DESC)::INT AS place,
    reading_id, tag_id, signal_label, ts, value
FROM stored_readings r LEFT JOIN sensor_tags USING (tag_id)
WHERE r.equipment_id IS NOT NULL
QUALIFY place <= 20
