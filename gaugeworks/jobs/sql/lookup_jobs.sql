-- uses: folded_jobs, decode_messages
SELECT job_id, status IS NOT NULL AS is_found, status, outcome.records_processed,
    if(outcome IS NULL, NULL, coalesce([e.reason FOR e IN outcome.errors], [])) AS reasons
FROM (SELECT DISTINCT job_id FROM decode_messages WHERE kind = 'notice')
LEFT JOIN folded_jobs USING (job_id)
