SELECT sensor_id, max(recent) AS peak_failures,
       first(log_date ORDER BY recent DESC, log_date) AS peak_end, count(*) AS failures
FROM (
    SELECT *, count(*) OVER (PARTITION BY sensor_id ORDER BY epoch_us(log_date)
                             RANGE 3599999999 PRECEDING) AS recent
    FROM failures
    WHERE sensor_id IS NOT NULL AND log_date IS NOT NULL
)
GROUP BY sensor_id
