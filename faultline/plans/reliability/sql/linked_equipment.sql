WITH RECURSIVE links AS (
    SELECT DISTINCT a.equipment_id AS here, b.equipment_id AS there
    FROM {{assignments}} a JOIN {{assignments}} b USING (sensor_id)
), reach(equipment_id, reached) AS (
    SELECT equipment_id, equipment_id FROM equipment_sensors WHERE equipment_id IS NOT NULL
    UNION
    SELECT equipment_id, there FROM reach JOIN links ON here = reached
), members AS (
    SELECT equipment_id, min(reached) AS cluster_id, count(*) AS machines FROM reach GROUP BY ALL
)
SELECT *, (SELECT count(DISTINCT sensor_id)
           FROM members o JOIN equipment_sensors USING (equipment_id)
           WHERE o.cluster_id = m.cluster_id) AS sensors
FROM members m
