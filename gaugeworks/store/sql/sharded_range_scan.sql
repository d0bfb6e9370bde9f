-- uses: readings_range_scan
SELECT reading_id, segment, strftime(ts, '%Y-%m') AS month, tag_id, ts, value, quality
FROM readings_range_scan LEFT JOIN sensor_tags USING (tag_id)
