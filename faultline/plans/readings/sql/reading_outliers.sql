WITH readings AS (
    SELECT sensor_id, log_date, unnest(['temperature', 'vibration']) AS reading,
           unnest([temperature, vibration]) AS reading_value
    FROM failures
    WHERE sensor_id IS NOT NULL
), centred AS (
    SELECT *, median(reading_value) OVER series AS median_value
    FROM readings
    WHERE isfinite(reading_value)
    WINDOW series AS (PARTITION BY sensor_id, reading)
    QUALIFY count(*) OVER series >= 20
)
SELECT *, 0.6745 * (reading_value - median_value)
    / nullif(median(abs(reading_value - median_value)) OVER (PARTITION BY sensor_id, reading), 0)
    AS score
FROM centred
QUALIFY abs(score) > 3.5
