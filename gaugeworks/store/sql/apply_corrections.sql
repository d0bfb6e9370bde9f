-- uses: flagged_readings, stored_readings
WITH winners AS (
    SELECT tag_id, ts, value AS new_value, batch_id, row_seq
    FROM flagged_readings
    WHERE NOT (is_outlier OR is_spike OR is_frozen)
        AND upper(tenant) IN (SELECT tenant FROM tenant_profiles)
    QUALIFY row_number() OVER (PARTITION BY tag_id, ts ORDER BY batch_id DESC, row_seq DESC) = 1
)
SELECT reading_id, tag_id, ts, value AS old_value, new_value, quality AS old_quality,
    batch_id, row_seq
FROM stored_readings JOIN winners USING (tag_id, ts)
WHERE value <> new_value
