SELECT scrubbed_date AS log_date, sensor_id, scrubbed_temperature AS temperature,
       scrubbed_vibration AS vibration
FROM {{cleaned_lines}}
