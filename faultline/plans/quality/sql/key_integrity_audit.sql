SELECT * FROM (
    SELECT 'sensor_repeated' AS finding, sensor_id AS key_value, count(*) AS n_rows
    FROM equipment_sensors GROUP BY sensor_id HAVING count(*) > 1
    UNION ALL
    SELECT 'sensor_without_equipment', sensor_id, count(*)
    FROM equipment_sensors GROUP BY sensor_id HAVING bool_and(equipment_id IS NULL)
    UNION ALL
    SELECT 'equipment_unknown', equipment_id, count(*)
    FROM equipment_sensors ANTI JOIN equipment USING (equipment_id) GROUP BY equipment_id
    UNION ALL
    SELECT 'equipment_repeated', equipment_id, count(*)
    FROM equipment GROUP BY equipment_id HAVING count(*) > 1
    UNION ALL
    SELECT 'equipment_without_sensor', equipment_id, count(*)
    FROM equipment ANTI JOIN {{assignments}} USING (equipment_id) GROUP BY equipment_id
    UNION ALL
    SELECT 'code_shared', code, count(*)
    FROM equipment GROUP BY code HAVING count(DISTINCT equipment_id) > 1
)
WHERE key_value IS NOT NULL
