SELECT DISTINCT log_date, sensor_id, temperature, vibration
FROM {{cleaned_lines}}
WHERE received_at BETWEEN log_date AND log_date + INTERVAL 168 HOUR
