WITH lines AS (
    SELECT sensor_id, log_date, level
    FROM {{cleaned_lines}}
    WHERE sensor_id <> '' AND received_at BETWEEN log_date AND log_date + INTERVAL 168 HOUR
)
SELECT w.sensor_id, w.log_date AS warned_at, min(e.log_date) AS escalated_at
FROM (FROM lines WHERE level = 'WARNING') w
LEFT JOIN (FROM lines WHERE level = 'ERROR') e
    ON e.sensor_id = w.sensor_id AND e.log_date > w.log_date
   AND e.log_date <= w.log_date + INTERVAL 10 MINUTE
GROUP BY ALL
