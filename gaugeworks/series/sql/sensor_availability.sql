-- uses: reading_intervals
WITH sensors AS (
    SELECT tag_id, min(since) AS first_ts, max(ts) AS last_ts,
        count(*) FILTER (micros > 3 * usual) AS n_outages,
        coalesce(sum(micros - usual) FILTER (micros > 3 * usual), 0) AS lost,
        epoch_us(last_ts) - epoch_us(first_ts) AS lifetime
    FROM reading_intervals
    GROUP BY tag_id
)
SELECT tag_id, first_ts, last_ts, n_outages, lost / 1e6 AS lost_seconds,
    (lifetime - lost) / lifetime AS availability,
    (lifetime - lost) / 1e6 / (n_outages + 1) AS mean_uptime_seconds
FROM sensors
