-- uses: equipment_identity_groups
WITH survivors AS (
    SELECT group_id, first(asset_id ORDER BY equipment_id) FILTER (asset_id IS NOT NULL) AS asset_id
    FROM equipment JOIN equipment_identity_groups USING (equipment_id)
    GROUP BY group_id
), placed AS (
    SELECT r.*, coalesce(e.equipment_id, r.equipment_id) AS machine
    FROM sensor_readings r
    LEFT JOIN sensor_tags t USING (tag_id)
    LEFT JOIN equipment e ON e.equipment_id = t.equipment_id
)
SELECT reading_id, tag_id,
    p.equipment_id AS old_equipment_id, coalesce(g.group_id, machine) AS new_equipment_id,
    p.asset_id AS old_asset_id, coalesce(a.asset_id, p.asset_id) AS new_asset_id
FROM placed p
LEFT JOIN equipment_identity_groups g ON g.equipment_id = machine
LEFT JOIN survivors s USING (group_id)
LEFT JOIN assets a ON a.asset_id = s.asset_id
WHERE old_equipment_id IS DISTINCT FROM new_equipment_id
    OR old_asset_id IS DISTINCT FROM new_asset_id
