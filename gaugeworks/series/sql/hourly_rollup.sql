-- uses: distinct_samples
SELECT tag_id, date_trunc('hour', ts) AS hour_start, count(*) AS n_readings,
    count(*) FILTER (quality = 'saudavel') AS n_healthy,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    arg_min(value, ts) AS first_value, arg_max(value, ts) AS last_value
FROM distinct_samples
GROUP BY ALL
