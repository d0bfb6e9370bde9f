SELECT batch_id, row_seq, r.tag_id, t.name AS tag_name, signal_label, t.equipment_id,
    e.name AS equipment_name, e.asset_id, a.name AS asset_name, i.name AS industry_name
FROM staged_readings r
LEFT JOIN sensor_tags t ON t.tag_id = r.tag_id
LEFT JOIN equipment e ON e.equipment_id = t.equipment_id
LEFT JOIN assets a ON a.asset_id = e.asset_id
LEFT JOIN industries i ON i.industry_id = a.industry_id
