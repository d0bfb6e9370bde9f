-- uses: labelled_readings
SELECT batch_id, row_seq, is_outlier, is_spike, is_frozen, is_known, quality FROM labelled_readings
