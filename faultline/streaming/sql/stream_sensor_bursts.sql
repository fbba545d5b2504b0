WITH marked AS (
    SELECT *, log_date > lag(log_date) OVER (PARTITION BY sensor_id ORDER BY log_date)
                         + INTERVAL 10 MINUTE AS opens
    FROM failures
    WHERE sensor_id IS NOT NULL AND loaded_at BETWEEN log_date AND log_date + INTERVAL 48 HOUR
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY log_date) AS burst
    FROM marked
)
SELECT sensor_id, min(log_date) AS started_at, max(log_date) AS ended_at, count(*) AS failures
FROM numbered
GROUP BY sensor_id, burst
