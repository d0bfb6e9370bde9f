-- uses: folded_jobs
WITH findings AS (
    SELECT job_id, lower(unnest(outcome.errors).reason) AS reason FROM folded_jobs
), counted AS (
    SELECT j.job_id, count(f.job_id) AS n_findings,
        count(*) FILTER (reason LIKE '%spike%') AS records_spike,
        count(*) FILTER (reason LIKE '%frozen%') AS records_frozen,
        count(*) FILTER (reason LIKE '%duplicate%') AS records_duplicate
    FROM folded_jobs j LEFT JOIN findings f ON f.job_id = j.job_id
    WHERE outcome IS NOT NULL
    GROUP BY j.job_id
)
SELECT job_id, tenant, split(file_name, '/')[-1] AS filename,
    coalesce(outcome.records_processed, 0) AS records_processed,
    records_processed - n_findings AS records_healthy,
    n_findings - records_spike - records_frozen - records_duplicate AS records_outlier,
    records_spike, records_frozen, records_duplicate
FROM folded_jobs JOIN counted USING (job_id)
