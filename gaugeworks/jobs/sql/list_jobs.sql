-- uses: job_current_state
SELECT job_id, row_number() OVER (ORDER BY submitted_at DESC, job_id) AS place, tenant, file_name,
    submitted_at, records_processed, n_errors
FROM job_current_state
WHERE status = 'FAILED'
