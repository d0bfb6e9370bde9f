-- uses: store_healthy_readings
SELECT tag_id, ts, value, asset_id, equipment_id, batch_id, row_seq
FROM store_healthy_readings
JOIN sensor_tags USING (tag_id)
JOIN equipment USING (equipment_id)
JOIN assets USING (asset_id)
ANTI JOIN (SELECT tag_id, ts FROM store_healthy_readings WHERE outcome = 'stored')
    USING (tag_id, ts)
WHERE outcome = 'unknown_id'
QUALIFY row_number() OVER (PARTITION BY tag_id, ts ORDER BY batch_id, row_seq) = 1
