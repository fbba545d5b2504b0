SELECT log_date, sensor_id, if(isnan(temperature), NULL, temperature) AS temperature,
       if(isnan(vibration), NULL, vibration) AS vibration, count(*) AS copies,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM failures
GROUP BY ALL
