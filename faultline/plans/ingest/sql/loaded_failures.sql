-- The cleaned log rows that fit the loaded table.
SELECT * FROM {{clean_log}} WHERE coalesce(length(sensor_id), 0) <= 100
