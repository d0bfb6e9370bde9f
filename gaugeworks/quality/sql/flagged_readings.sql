-- uses: flag_duplicates, flag_spikes, flag_frozen
SELECT r.*,
    occurrence IS NOT NULL AS is_duplicate,
    side IS NOT NULL AS is_spike,
    run_position IS NOT NULL AS is_frozen,
    NOT in_range OR r.value IS NULL OR is_duplicate AS is_outlier
FROM parsed_readings r
LEFT JOIN flag_duplicates USING (batch_id, row_seq)
LEFT JOIN flag_spikes USING (batch_id, row_seq)
LEFT JOIN flag_frozen USING (batch_id, row_seq)
