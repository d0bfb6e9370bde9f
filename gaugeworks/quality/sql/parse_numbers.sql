SELECT batch_id, row_seq, numbers[1] AS point_value, numbers[2] AS comma_value
FROM (
    SELECT batch_id, row_seq, trim(value_text, ' ' || chr(9)) AS trimmed, [
        CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) + 0.0
        END
        FOR t IN [trimmed, replace(trimmed, ',', '.')]
    ] AS numbers
    FROM staged_readings
)
