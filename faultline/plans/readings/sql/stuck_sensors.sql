WITH reports AS (
    SELECT DISTINCT sensor_id, log_date, temperature, vibration
    FROM failures
    WHERE sensor_id IS NOT NULL AND log_date IS NOT NULL
      AND isfinite(temperature) AND isfinite(vibration)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY log_date, temperature, vibration)
        - row_number() OVER (PARTITION BY sensor_id, temperature, vibration ORDER BY log_date)
        AS run
    FROM reports
)
SELECT sensor_id, min(log_date) AS started_at, max(log_date) AS ended_at, count(*) AS n_reports,
       temperature, vibration
FROM runs
GROUP BY sensor_id, temperature, vibration, run
HAVING count(*) >= 5
