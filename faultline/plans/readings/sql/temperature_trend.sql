SELECT sensor_id, count(*) AS n_rows, avg(temperature) AS mean_temperature,
       regr_slope(temperature, epoch(log_date - TIMESTAMP '2020-01-01') / 86400) AS slope_per_day
FROM failures
WHERE sensor_id IS NOT NULL AND isfinite(temperature) AND log_date >= '2010-01-01'
GROUP BY sensor_id
HAVING count(*) >= 10 AND count(DISTINCT log_date::DATE) >= 2
