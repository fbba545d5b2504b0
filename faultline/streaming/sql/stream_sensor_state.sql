SELECT sensor_id, count(*) OVER sensor AS failures, min(log_date) OVER sensor AS first_log_date,
       log_date AS last_log_date, t AS temperature, v AS vibration
FROM (
    SELECT sensor_id, log_date, if(isnan(temperature), NULL, temperature) AS t,
           if(isnan(vibration), NULL, vibration) AS v
    FROM failures
    WHERE sensor_id IS NOT NULL AND log_date IS NOT NULL
)
WINDOW sensor AS (PARTITION BY sensor_id)
QUALIFY row_number() OVER (sensor ORDER BY log_date DESC, t DESC NULLS LAST, v DESC NULLS LAST) = 1
