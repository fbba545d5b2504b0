-- The distinct map rows that have both ids.
SELECT DISTINCT equipment_id, sensor_id
FROM equipment_sensors
WHERE equipment_id IS NOT NULL AND sensor_id IS NOT NULL
