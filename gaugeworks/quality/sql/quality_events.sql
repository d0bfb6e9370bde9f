-- uses: labelled_readings
SELECT job_id, tenant, first(file_name ORDER BY batch_id, row_seq) AS filename,
    count(*) AS records_processed,
    count(*) FILTER (quality = 'saudavel') AS records_healthy,
    count(*) FILTER (NOT in_range OR value IS NULL) AS records_outlier,
    count(*) FILTER (is_spike) AS records_spike,
    count(*) FILTER (is_frozen) AS records_frozen,
    count(*) FILTER (is_duplicate OR is_known) AS records_duplicate
FROM labelled_readings
GROUP BY job_id, tenant
