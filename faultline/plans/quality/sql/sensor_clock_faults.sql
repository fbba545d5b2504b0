SELECT sensor_id, count(*) AS failures, count(*) - count(log_date) AS undated,
       count(*) FILTER (log_date < '2010-01-01') AS reset,
       count(*) FILTER (log_date > loaded_at) AS ahead,
       max(epoch_us(log_date) - epoch_us(loaded_at)) FILTER (log_date > loaded_at) // 1000000
           AS max_seconds_ahead
FROM failures
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
HAVING undated + reset + ahead > 0
