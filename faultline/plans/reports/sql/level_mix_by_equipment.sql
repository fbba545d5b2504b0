SELECT equipment_id, (year(log_date) * 100 + month(log_date))::INT AS year_month,
       count(*) FILTER (level = 'ERROR') AS errors,
       count(*) FILTER (level = 'WARNING') AS warnings,
       count(*) - errors - warnings AS other_levels, errors / count(*) AS error_share
FROM {{cleaned_lines}} JOIN {{assignments}} USING (sensor_id)
WHERE log_date IS NOT NULL
GROUP BY equipment_id, year_month
