-- uses: tag_robust_stats
SELECT batch_id, row_seq, tag_id, value, if(value < lower_bound, 'low', 'high') AS side
FROM parsed_readings JOIN tag_robust_stats USING (batch_id, tag_id)
WHERE testable AND (value < lower_bound OR value > upper_bound)
