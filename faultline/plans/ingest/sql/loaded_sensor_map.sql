-- The delivered map rows that fit the loaded table.
SELECT equipment_id, sensor_id
FROM {{read_sensor_map}}
WHERE greatest(length(equipment_id), length(sensor_id), 0) <= 100
