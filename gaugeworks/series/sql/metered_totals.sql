-- uses: distinct_samples
WITH segments AS (
    SELECT *, lead(ts) OVER timeline AS next_ts, lead(value) OVER timeline AS next_value
    FROM distinct_samples
    WHERE signal_label IN ('flow', 'flow_rate', 'active_power')
    WINDOW timeline AS (PARTITION BY tag_id ORDER BY ts)
), pieces AS (
    SELECT tag_id, signal_label, equipment_id,
        date_trunc('day', ts)::TIMESTAMP + to_days(later) AS day_start,
        epoch_us(next_ts) - epoch_us(ts) AS length,
        epoch_us(greatest(ts, day_start)) - epoch_us(ts) AS since,
        epoch_us(least(next_ts, day_start + INTERVAL 1 DAY)) - epoch_us(ts) AS until,
        value * (1 - since / length) + next_value * (since / length) AS first_rate,
        value * (1 - until / length) + next_value * (until / length) AS last_rate
    FROM segments, (VALUES (0), (1)) AS days(later)
    WHERE next_ts <= ts + INTERVAL 1 HOUR
)
SELECT tag_id, day_start, signal_label, equipment_id,
    sum(until - since) / 1e6 AS covered_seconds,
    sum((first_rate / 2 + last_rate / 2) * ((until - since) / 3.6e9)) AS total,
    total / (covered_seconds / 3600) AS mean_rate
FROM pieces
WHERE until > since
GROUP BY tag_id, day_start, signal_label, equipment_id
