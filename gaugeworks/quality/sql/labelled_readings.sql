-- uses: flag_cross_file_duplicates, flag_historical_duplicates, labels_by_flags
SELECT r.*, first_batch_id IS NOT NULL OR n_stored IS NOT NULL AS is_known,
    if(is_known, 'outlier', label) AS quality
FROM flagged_readings r
JOIN labels_by_flags USING (is_outlier, is_spike, is_frozen)
LEFT JOIN flag_cross_file_duplicates USING (batch_id, row_seq)
LEFT JOIN flag_historical_duplicates USING (batch_id, row_seq)
