-- uses: validation_findings
WITH batches AS (
    SELECT batch_id, arg_min(job_id, row_seq) AS job_id, arg_min(tenant, row_seq) AS tenant,
        count(*) AS n, count_if(quality = 'saudavel') AS healthy
    FROM labelled_readings
    GROUP BY batch_id
), reasons AS (
    SELECT job_id, tenant, list(reason ORDER BY batch_id, rule_no) AS reasons
    FROM batches JOIN validation_findings USING (batch_id)
    GROUP BY ALL
)
SELECT job_id, tenant, sum(n)::BIGINT AS records_processed, sum(healthy)::BIGINT AS records_healthy,
    count(*) AS n_batches, count(*) FILTER (healthy > 0) AS loadable_batches,
    coalesce(reasons, []) AS errors, if(reasons IS NULL, 'DONE', 'FAILED') AS status
FROM batches LEFT JOIN reasons USING (job_id, tenant)
GROUP BY job_id, tenant, reasons
