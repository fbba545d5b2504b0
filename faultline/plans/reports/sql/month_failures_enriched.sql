SELECT log_date, sensor_id, temperature, vibration, mapped_equipment_id, equipment_id, code,
       group_name
FROM {{joined_failures}}
WHERE year_month = 202001
