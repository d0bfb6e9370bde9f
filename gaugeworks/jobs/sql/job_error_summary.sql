-- uses: folded_jobs
SELECT tenant, e.stage,
    string_split(regexp_replace(e.reason, '^\d{1,12} ', ''), ':')[1] AS error_kind,
    count(*) AS n_errors, count(DISTINCT job_id) AS n_jobs,
    sum(concat('0', regexp_extract(e.reason, '^(\d{1,12}) ', 1))::BIGINT)::BIGINT AS n_rows
FROM (SELECT job_id, tenant, unnest(outcome.errors) AS e FROM folded_jobs)
WHERE e IS NOT NULL
GROUP BY ALL
