-- uses: job_current_state
SELECT tenant, status, count(*) AS n_jobs, min(submitted_at) AS oldest_submitted_at,
    max(updated_at) AS last_updated_at,
    coalesce(sum(records_processed), 0)::BIGINT AS records_processed
FROM job_current_state
GROUP BY ALL
