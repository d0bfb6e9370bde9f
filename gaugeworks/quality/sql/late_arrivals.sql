-- uses: parsed_readings
WITH used AS (
    SELECT tenant, strftime(received_at, '%Y-%m') AS received_month,
        (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay,
        tag_id IS NOT NULL AND ts < max(ts) OVER (
            PARTITION BY tag_id ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS backfill
    FROM parsed_readings
    WHERE in_range
)
SELECT tenant, received_month, count(*) AS n_rows, count(*) FILTER (backfill) AS n_backfill,
    count(*) FILTER (delay > 86400) AS n_over_day, median(delay) AS median_delay,
    max(delay) AS max_delay
FROM used
GROUP BY ALL
