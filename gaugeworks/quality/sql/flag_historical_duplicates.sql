-- uses: parsed_readings, stored_readings
SELECT batch_id, row_seq, tag_id, ts, n_stored, first_reading_id
FROM parsed_readings
JOIN (
    SELECT tag_id, ts, count(*) AS n_stored, min(reading_id) AS first_reading_id
    FROM stored_readings
    GROUP BY ALL
) USING (tag_id, ts)
