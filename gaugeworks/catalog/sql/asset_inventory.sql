-- uses: stored_readings
SELECT a.asset_id, a.name AS asset_name, i.name AS industry_name,
    count(DISTINCT e.equipment_id) AS n_equipment,
    count(DISTINCT t.tag_id) AS n_tags,
    count(t.tag_id) FILTER (reading_id IS NULL) AS n_silent_tags,
    count(reading_id) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM assets a
LEFT JOIN industries i ON i.industry_id = a.industry_id
LEFT JOIN equipment e ON e.asset_id = a.asset_id
LEFT JOIN sensor_tags t ON t.equipment_id = e.equipment_id
LEFT JOIN stored_readings r ON r.tag_id = t.tag_id
GROUP BY ALL
