-- uses: stored_readings
WITH compared AS (
    SELECT r.tag_id, t.equipment_id AS catalog_equipment_id, e.asset_id AS catalog_asset_id, ts,
        r.equipment_id <> t.equipment_id AS wrong_equipment, r.asset_id <> e.asset_id AS wrong_asset
    FROM stored_readings r
    JOIN sensor_tags t ON t.tag_id = r.tag_id
    LEFT JOIN equipment e ON e.equipment_id = t.equipment_id
)
SELECT tag_id, catalog_equipment_id, catalog_asset_id, count(*) AS n_readings,
    count(*) FILTER (wrong_equipment) AS n_wrong_equipment,
    count(*) FILTER (wrong_asset) AS n_wrong_asset,
    min(ts) FILTER (wrong_equipment OR wrong_asset) AS first_ts,
    max(ts) FILTER (wrong_equipment OR wrong_asset) AS last_ts
FROM compared
GROUP BY ALL
HAVING n_wrong_equipment + n_wrong_asset > 0
