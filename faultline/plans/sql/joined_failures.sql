-- Each failure once per matching map row and equipment row, or once if there is none.
SELECT f.*, m.sensor_id IS NOT NULL AS is_mapped, m.equipment_id AS mapped_equipment_id, e.*
FROM {{dated_failures}} f
LEFT JOIN equipment_sensors m ON m.sensor_id = f.sensor_id
LEFT JOIN equipment e ON e.equipment_id = m.equipment_id
