-- uses: labelled_readings
SELECT CASE grouping(tenant, equipment_id) WHEN 0 THEN 'equipment' WHEN 1 THEN 'tenant' ELSE 'all'
    END AS level,
    tenant, equipment_id, count(*) AS n_rows,
    count(DISTINCT job_id) AS n_jobs,
    count(DISTINCT tag_id) AS n_tags,
    count(*) FILTER (quality = 'saudavel') AS n_healthy,
    count(*) FILTER (is_outlier) AS n_outlier,
    count(*) FILTER (is_spike) AS n_spike,
    count(*) FILTER (is_frozen) AS n_frozen,
    count(*) FILTER (is_known) AS n_known,
    n_healthy / nullif(n_rows, 0) AS healthy_share
FROM labelled_readings
GROUP BY ROLLUP (tenant, equipment_id)
