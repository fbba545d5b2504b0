WITH old_pairs AS (
    SELECT sensor_id, equipment_id FROM equipment_sensors
    WHERE length(sensor_id) <= 100 AND length(equipment_id) <= 100
), new_pairs AS (
    SELECT sensor_id, equipment_id FROM {{read_sensor_map}}
    WHERE length(sensor_id) <= 100 AND length(equipment_id) <= 100
)
SELECT *, count(DISTINCT outcome) OVER (PARTITION BY sensor_id) = 2 AS sensor_moved
FROM (
    SELECT *, 'added' AS outcome FROM (FROM new_pairs EXCEPT FROM old_pairs)
    UNION ALL
    SELECT *, 'removed' FROM (FROM old_pairs EXCEPT FROM new_pairs)
)
