-- uses: stored_readings
SELECT segment, strftime(ts, '%Y-%m') AS month,
    count(*) AS n_readings, count(DISTINCT tag_id) AS n_tags,
    min(ts) AS first_ts, max(ts) AS last_ts, bit_xor(reading_id) AS id_checksum
FROM stored_readings LEFT JOIN sensor_tags USING (tag_id)
GROUP BY ALL
