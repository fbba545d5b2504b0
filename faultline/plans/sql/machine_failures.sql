-- Each failure once for every machine of its sensor.
SELECT * FROM {{dated_failures}} JOIN {{assignments}} USING (sensor_id)
