-- uses: parsed_readings
SELECT batch_id, row_seq, ts IS NULL AS bad_time, value IS NULL AS bad_value, ts_text, value_text
FROM parsed_readings
WHERE ts IS NULL OR value IS NULL
