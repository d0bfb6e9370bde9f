-- uses: timed_messages
SELECT tenant, published_at::DATE AS report_date, count(*) AS n_events,
    sum(records_processed)::BIGINT AS records_processed,
    sum(records_healthy)::BIGINT AS records_healthy,
    sum(records_outlier)::BIGINT AS records_outlier,
    sum(records_spike)::BIGINT AS records_spike,
    sum(records_frozen)::BIGINT AS records_frozen,
    sum(records_duplicate)::BIGINT AS records_duplicate,
    sum(m.records_healthy) / nullif(sum(m.records_processed), 0) AS healthy_share
FROM timed_messages m
WHERE kind = 'quality'
GROUP BY ALL
