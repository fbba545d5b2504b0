-- Each failure once for every group that its sensor reaches.
SELECT *
FROM {{dated_failures}}
JOIN (
    SELECT DISTINCT sensor_id, group_name
    FROM equipment_sensors JOIN equipment USING (equipment_id)
    WHERE group_name IS NOT NULL
) USING (sensor_id)
