WITH items AS (
    SELECT DISTINCT equipment_id, date_trunc('hour', log_date) AS slot, sensor_id
    FROM {{machine_failures}}
    WHERE log_date IS NOT NULL
), pairs AS (
    SELECT equipment_id, slot, a.sensor_id AS sensor_a, b.sensor_id AS sensor_b
    FROM items a JOIN items b USING (equipment_id, slot)
    WHERE a.sensor_id < b.sensor_id
), occurrences AS (
    SELECT *, NULL::VARCHAR AS sensor_c FROM pairs
    UNION ALL
    FROM pairs JOIN items USING (equipment_id, slot) WHERE sensor_b < sensor_id
)
SELECT equipment_id, sensor_a, sensor_b, sensor_c, count(*) AS hours_together,
       count(*) / (SELECT count(DISTINCT slot) FROM items i WHERE i.equipment_id = o.equipment_id)
           AS support
FROM occurrences o
GROUP BY equipment_id, sensor_a, sensor_b, sensor_c
HAVING count(*) >= 5
