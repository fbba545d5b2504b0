-- One row per listed machine, with its least code and group.
SELECT equipment_id, min(code) AS code, min(group_name) AS group_name
FROM equipment
WHERE equipment_id IS NOT NULL
GROUP BY equipment_id
