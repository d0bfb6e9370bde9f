-- uses: folded_jobs
SELECT * EXCLUDE (outcome), outcome.records_processed, outcome.batches_loaded,
    outcome.duration_seconds,
    CASE WHEN outcome IS NOT NULL THEN coalesce(len(outcome.errors), 0)::INT END AS n_errors
FROM folded_jobs
