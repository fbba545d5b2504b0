SELECT code, equipment_id, min(group_name) AS group_name, min(sensor_id) AS sensor_id,
       count(*) AS failures, count(temperature) AS temperature_readings
FROM {{month_failures_enriched}}
WHERE equipment_id IS NOT NULL
GROUP BY code, equipment_id
