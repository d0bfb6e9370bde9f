-- uses: parsed_readings, stored_readings
SELECT tag_id, ts, batch_id, row_seq, value
FROM parsed_readings ANTI JOIN stored_readings USING (tag_id, ts)
WHERE tag_id IS NOT NULL AND value IS NOT NULL AND in_range
QUALIFY row_number() OVER (PARTITION BY tag_id, ts ORDER BY batch_id, row_seq) = 1
