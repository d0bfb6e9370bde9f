-- uses: timed_messages
SELECT *
FROM (
    SELECT message_id, unnest(['spike', 'frozen']) AS rule, job_id, tenant, published_at,
        records_processed, unnest([records_spike, records_frozen]) AS n_flagged,
        unnest([spike_alert_pct, frozen_alert_pct]) AS threshold_pct
    FROM timed_messages JOIN tenant_profiles USING (tenant)
    WHERE kind = 'quality' AND records_processed > 0
)
WHERE 100 * n_flagged::HUGEINT > threshold_pct * records_processed::HUGEINT
