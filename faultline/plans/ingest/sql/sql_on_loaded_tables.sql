WITH failures AS {{loaded_failures}},
equipment_sensors AS {{loaded_sensor_map}},
equipment AS {{loaded_equipment}}
SELECT year_month, group_name, count(*) AS failures,
       count(DISTINCT equipment_id) AS failing_machines,
       row_number() OVER (PARTITION BY year_month
                          ORDER BY count(*), group_name NULLS FIRST)::INT AS position
FROM {{joined_failures}}
WHERE year_month IS NOT NULL AND equipment_id IS NOT NULL
GROUP BY year_month, group_name
