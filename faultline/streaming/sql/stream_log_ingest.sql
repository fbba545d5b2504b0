SELECT file_id, line_no, received_at, log_date, sensor_id, temperature, vibration,
       (year(log_date) * 100 + month(log_date))::INT AS year_month
FROM {{cleaned_lines}}
