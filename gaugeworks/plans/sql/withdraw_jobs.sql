-- uses: store_healthy_readings, quality_events
WITH alerted AS (
    SELECT job_id
    FROM quality_events JOIN tenant_profiles USING (tenant)
    WHERE 100 * records_spike > spike_alert_pct * records_processed
        OR 100 * records_frozen > frozen_alert_pct * records_processed
), withdrawn AS (
    SELECT DISTINCT batch_id FROM staged_readings SEMI JOIN alerted USING (job_id)
), healthy_without_them AS (
    SELECT *
    FROM flagged_readings ANTI JOIN withdrawn USING (batch_id)
    ANTI JOIN stored_readings USING (tag_id, ts)
    WHERE NOT (is_outlier OR is_spike OR is_frozen)
    QUALIFY batch_id = min(batch_id) OVER (PARTITION BY tag_id, ts)
), stored_after AS (
    SELECT batch_id, row_seq
    FROM healthy_without_them
    WHERE upper(tenant) IN (SELECT tenant FROM tenant_profiles)
        AND asset_id IN (SELECT asset_id FROM assets)
        AND equipment_id IN (SELECT equipment_id FROM equipment)
        AND tag_id IN (SELECT tag_id FROM sensor_tags)
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY tag_id, ts)
)
SELECT batch_id, row_seq, job_id, if(outcome = 'stored', 'removed', 'restored') AS change,
    segment, r.tag_id, ts, value
FROM store_healthy_readings r
JOIN staged_readings USING (batch_id, row_seq)
LEFT JOIN (SELECT *, true AS is_stored FROM stored_after) USING (batch_id, row_seq)
WHERE (outcome = 'stored') <> coalesce(is_stored, false)
