-- uses: parse_timestamps, parse_numbers
SELECT s.* REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
    utc_ts AS ts, wall_second, point_value AS value,
    coalesce(utc_ts < TIMESTAMP '2016-01-04', false) AS too_old,
    coalesce(utc_ts > TIMESTAMP '2026-01-02', false) AS in_future,
    utc_ts IS NOT NULL AND NOT too_old AND NOT in_future AS in_range
FROM staged_readings s
JOIN parse_timestamps USING (batch_id, row_seq)
JOIN parse_numbers USING (batch_id, row_seq)
