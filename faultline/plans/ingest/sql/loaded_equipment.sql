-- The delivered equipment records that fit the loaded table.
SELECT equipment_id, code, group_name
FROM {{read_equipment_list}}
WHERE greatest(length(equipment_id), length(code), length(group_name), 0) <= 100
