SELECT log_date, sensor_id, temperature, vibration FROM {{cleaned_lines}}
