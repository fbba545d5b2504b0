SELECT log_date, error, sensor_id, to_drop_column, temperature, vibration FROM {{log_fields}}
