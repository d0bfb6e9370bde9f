-- uses: flagged_readings
WITH ranked AS (
    SELECT tenant, tag_id, count(*) AS n_rows, count(*) FILTER (faulty) AS n_faulty,
        count(DISTINCT batch_id) FILTER (faulty) AS n_faulty_batches,
        row_number() OVER (PARTITION BY tenant ORDER BY n_faulty DESC, tag_id)::INT AS place
    FROM (SELECT *, is_spike OR is_frozen OR value IS NULL AS faulty FROM flagged_readings)
    WHERE tag_id IS NOT NULL
    GROUP BY tenant, tag_id
)
SELECT tenant, place, tag_id, name AS tag_name, n_rows, n_faulty, n_faulty_batches,
    n_faulty / n_rows AS faulty_share
FROM ranked LEFT JOIN sensor_tags USING (tag_id)
WHERE n_faulty > 0 AND place <= 10
