WITH marked AS (
    SELECT *, log_date > lag(log_date) OVER (PARTITION BY equipment_id ORDER BY log_date)
                         + INTERVAL 30 MINUTE AS opens
    FROM {{machine_failures}}
    WHERE log_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY equipment_id ORDER BY log_date) AS incident
    FROM marked
)
SELECT equipment_id, min(log_date) AS started_at, max(log_date) AS ended_at, count(*) AS failures,
       count(DISTINCT sensor_id) AS sensors,
       first(sensor_id ORDER BY log_date, sensor_id) AS first_sensor_id,
       max(temperature) FILTER (isfinite(temperature)) AS max_temperature
FROM numbered
GROUP BY equipment_id, incident
