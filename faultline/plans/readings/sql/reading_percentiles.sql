SELECT group_name, reading, count(*) AS n_values, quantile_cont(reading_value, 0.05) AS p05,
       quantile_cont(reading_value, 0.5) AS p50, quantile_cont(reading_value, 0.95) AS p95,
       quantile_cont(reading_value, 0.99) AS p99
FROM {{group_readings}}
GROUP BY ALL
