-- uses: parsed_readings, stored_readings
SELECT reading_id, tag_id, ts, value, quality
FROM stored_readings
JOIN (SELECT tag_id, min(ts) AS low, max(ts) AS high FROM parsed_readings GROUP BY ALL)
    USING (tag_id)
WHERE ts BETWEEN low AND high
