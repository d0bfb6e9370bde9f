SELECT batch_id, row_seq, tag_id,
    min(row_seq) OVER copies AS first_row_seq, row_number() OVER copies AS occurrence
FROM staged_readings
WINDOW copies AS (PARTITION BY batch_id, tag_id, ts_text ORDER BY row_seq)
QUALIFY occurrence > 1
