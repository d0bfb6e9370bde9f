-- uses: labelled_readings
WITH batches AS (
    SELECT batch_id, arg_min(file_name, row_seq) AS file_name, [
        count_if(ts IS NULL), count_if(value IS NULL), count_if(is_duplicate), count_if(too_old),
        count_if(in_future), count_if(is_spike), count_if(is_frozen), count_if(is_known)
    ]::BIGINT[] AS hits
    FROM labelled_readings
    GROUP BY ALL
), worded AS (
    SELECT batch_id, file_name, unnest(range(1, 9)) AS rule_no, unnest(hits) AS n_rows, unnest([
        'rows with invalid timestamp',
        'rows with non-numeric value',
        'duplicate rows by tag_id + timestamp',
        'rows with timestamp before 2016',
        'rows with timestamp in the future',
        'rows with spike detected (3.0 MAD deviations)',
        'rows with frozen sensor (threshold=5)',
        'rows already exist in database (historical duplicate)'
    ]) AS wording
    FROM batches
)
SELECT batch_id, rule_no::INT AS rule_no, file_name, 'validate' AS stage, n_rows,
    n_rows || ' ' || wording AS reason
FROM worded
WHERE n_rows > 0
