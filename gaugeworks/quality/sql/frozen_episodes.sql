-- uses: value_runs
SELECT batch_id, run_start_seq AS start_seq, tag_id, max(row_seq) AS end_seq, count(*) AS n_rows,
    value, min(ts) FILTER (in_range) AS first_ts, max(ts) FILTER (in_range) AS last_ts
FROM value_runs
GROUP BY ALL
HAVING count(*) >= 5
