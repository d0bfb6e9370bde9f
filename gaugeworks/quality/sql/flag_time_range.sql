-- uses: parsed_readings
SELECT batch_id, row_seq, ts, if(too_old, 'too_old', 'future') AS fault
FROM parsed_readings
WHERE too_old OR in_future
