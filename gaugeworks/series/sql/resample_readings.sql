-- uses: distinct_samples
WITH spans AS (
    SELECT tag_id, ts, value, lead(ts) OVER (PARTITION BY tag_id ORDER BY ts) AS next_ts,
        time_bucket(INTERVAL 15 MINUTE, ts) AS step
    FROM distinct_samples
), offers AS (
    SELECT *, unnest(generate_series(step, step + INTERVAL 2 HOUR, INTERVAL 15 MINUTE)) AS grid_ts
    FROM spans
)
SELECT tag_id, grid_ts, value, ts AS source_ts
FROM offers
WHERE grid_ts >= ts AND grid_ts < least(next_ts, ts + INTERVAL 60 MINUTE)
