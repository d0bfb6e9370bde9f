-- uses: parsed_readings
SELECT job_id, strftime(wall_second, '%Y-%m') AS month, count(*) AS n_rows,
    count(value) AS n_values, count(nullif(signal_label, '')) AS n_labelled,
    count(DISTINCT tag_id) AS n_tags,
    strftime(min(wall_second), '%Y-%m-%dT%H:%M:%S') AS first_time,
    strftime(max(wall_second), '%Y-%m-%dT%H:%M:%S') AS last_time,
    min(value) AS min_value, max(value) AS max_value
FROM parsed_readings LEFT JOIN sensor_tags USING (tag_id)
WHERE wall_second IS NOT NULL
GROUP BY ALL
