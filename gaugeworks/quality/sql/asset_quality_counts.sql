-- uses: labelled_readings
SELECT a.asset_id, quality, a.name AS asset_name, count(*) AS n_rows
FROM labelled_readings r
LEFT JOIN sensor_tags t ON t.tag_id = r.tag_id
LEFT JOIN equipment e ON e.equipment_id = t.equipment_id
LEFT JOIN assets a ON a.asset_id = e.asset_id
GROUP BY ALL
