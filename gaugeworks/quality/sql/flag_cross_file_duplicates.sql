-- uses: flagged_readings
SELECT batch_id, row_seq, tag_id, ts, first_batch_id
FROM parsed_readings
JOIN (
    SELECT tag_id, ts, min(batch_id) AS first_batch_id
    FROM flagged_readings
    WHERE NOT (is_outlier OR is_spike OR is_frozen)
    GROUP BY ALL
) USING (tag_id, ts)
WHERE batch_id > first_batch_id
