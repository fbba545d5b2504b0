WITH active AS (SELECT DISTINCT sensor_id FROM {{dated_failures}} WHERE year_month = 202001)
SELECT equipment_id, sensor_id,
    (SELECT max(log_date) FROM failures f
     WHERE f.sensor_id = a.sensor_id AND log_date < '2020-01-01') AS last_log_date,
    (SELECT count(*) FROM {{assignments}} b JOIN active USING (sensor_id)
     WHERE b.equipment_id = a.equipment_id) AS active_neighbours
FROM {{assignments}} a ANTI JOIN active USING (sensor_id)
