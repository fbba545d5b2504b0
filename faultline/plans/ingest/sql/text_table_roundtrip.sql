SELECT log_date::VARCHAR AS log_date_text, log_date, year_month, sensor_id, temperature, vibration
FROM {{dated_failures}}
WHERE coalesce(length(sensor_id), 0) <= 100
