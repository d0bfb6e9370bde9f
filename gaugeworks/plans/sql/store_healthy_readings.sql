-- uses: labelled_readings
WITH judged AS (
    SELECT r.*, p.segment,
        CASE WHEN p.segment IS NULL THEN 'unknown_tenant'
            WHEN quality <> 'saudavel' THEN 'unhealthy'
            WHEN (
                asset_id IN (SELECT asset_id FROM assets)
                AND equipment_id IN (SELECT equipment_id FROM equipment)
                AND tag_id IN (SELECT tag_id FROM sensor_tags)
            ) IS NOT TRUE THEN 'unknown_id'
        END AS refusal
    FROM labelled_readings r LEFT JOIN tenant_profiles p ON p.tenant = upper(r.tenant)
)
SELECT batch_id, row_seq,
    coalesce(refusal, if(row_number() OVER copies > 1, 'repeat', 'stored')) AS outcome,
    quality, segment, strftime(ts, '%Y-%m') AS month, tag_id, ts, value
FROM judged
WINDOW copies AS (PARTITION BY batch_id, tag_id, ts, refusal ORDER BY row_seq)
