SELECT ['machine', 'group', NULL, 'fleet'][grouping(group_name, equipment_id) + 1] AS grain,
       year_month, group_name, equipment_id, count(*) AS failures,
       count(DISTINCT sensor_id) AS failing_sensors
FROM {{joined_failures}}
WHERE equipment_id IS NOT NULL AND year_month IS NOT NULL
GROUP BY ROLLUP (year_month), ROLLUP (group_name, equipment_id)
HAVING count(*) > 0
