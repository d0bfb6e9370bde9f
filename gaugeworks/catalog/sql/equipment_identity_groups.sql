WITH RECURSIVE links AS (
    SELECT a.equipment_id AS here, b.equipment_id AS there
    FROM equipment a JOIN equipment b USING (segment, name)
    UNION
    SELECT a.equipment_id, b.equipment_id FROM equipment a JOIN equipment b USING (segment, code)
), reach AS (
    SELECT here, there FROM links
    UNION
    SELECT reach.here, links.there FROM reach JOIN links ON links.here = reach.there
), members AS (
    SELECT here AS equipment_id, min(there) AS group_id FROM reach GROUP BY here
), sizes AS (
    SELECT group_id, count(DISTINCT equipment_id) AS n_members, count(tag_id) AS n_tags
    FROM members LEFT JOIN sensor_tags USING (equipment_id)
    GROUP BY group_id
)
SELECT equipment_id, group_id, n_members, n_tags FROM members JOIN sizes USING (group_id)
