SELECT sensor_id,
    if(EXISTS (FROM equipment_sensors m WHERE m.sensor_id = s.sensor_id),
       'unknown_equipment', 'not_in_map') AS reason,
    failures, last_log_date,
    (SELECT min(m.sensor_id) FROM equipment_sensors m
     WHERE ltrim(trim(m.sensor_id, ' '), '0') = nullif(ltrim(trim(s.sensor_id, ' '), '0'), '')
       AND m.sensor_id <> s.sensor_id) AS similar_sensor_id
FROM (
    SELECT sensor_id, count(*) AS failures, max(log_date) AS last_log_date
    FROM failures
    ANTI JOIN (FROM equipment_sensors JOIN equipment USING (equipment_id)) USING (sensor_id)
    WHERE sensor_id IS NOT NULL
    GROUP BY sensor_id
) s
