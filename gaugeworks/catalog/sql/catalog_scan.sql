WITH entries(kind, segment, name, entry_id, parent_id, signal_label) AS (
    SELECT 'asset', segment, name, asset_id, industry_id, NULL FROM assets
    UNION ALL
    SELECT 'equipment', segment, name, equipment_id, asset_id, NULL FROM equipment
    UNION ALL
    SELECT 'tag', segment, name, tag_id, equipment_id, signal_label FROM sensor_tags
)
SELECT kind, segment, name, entry_id, count(*) OVER namesakes AS n_ids, parent_id, signal_label
FROM entries
WINDOW namesakes AS (PARTITION BY kind, segment, name)
QUALIFY entry_id = max(entry_id) OVER namesakes
