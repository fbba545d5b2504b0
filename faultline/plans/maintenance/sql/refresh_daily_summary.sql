SELECT sensor_id, log_date::DATE AS log_day, count(*) AS failures,
       max(temperature) FILTER (isfinite(temperature)) AS max_temperature,
       max(vibration) FILTER (isfinite(vibration)) AS max_vibration,
       max(loaded_at) AS last_loaded_at
FROM failures
WHERE sensor_id IS NOT NULL AND log_date IS NOT NULL
GROUP BY ALL
