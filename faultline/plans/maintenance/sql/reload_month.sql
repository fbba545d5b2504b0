SELECT (year(log_date) * 100 + month(log_date))::INT AS year_month, count(*) AS n_rows,
       count(DISTINCT sensor_id) AS n_sensors, min(log_date) AS first_log_date,
       max(log_date) AS last_log_date
FROM (
    SELECT log_date, sensor_id FROM {{dated_failures}} WHERE year_month IS DISTINCT FROM 202001
    UNION ALL
    SELECT log_date, sensor_id FROM {{clean_log}} WHERE date_trunc('month', log_date) = '2020-01-01'
)
GROUP BY year_month
