-- uses: value_runs
SELECT batch_id, row_seq, tag_id, value, run_position, run_start_seq
FROM value_runs
WHERE run_position >= 5
