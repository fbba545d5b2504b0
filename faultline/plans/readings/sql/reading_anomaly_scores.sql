WITH measured AS (
    FROM {{machine_failures}} WHERE abs(temperature) < 999 AND abs(vibration) < 999
), models AS (
    SELECT equipment_id, avg(temperature) AS mt, avg(vibration) AS mv, var_samp(temperature) AS tt,
           var_samp(vibration) AS vv, covar_samp(temperature, vibration) AS tv
    FROM measured
    WHERE log_date < '2020-01-01'
    GROUP BY equipment_id
    HAVING count(*) >= 30 AND min(temperature) < max(temperature)
       AND min(vibration) < max(vibration) AND abs(corr(temperature, vibration)) < 0.999
)
SELECT equipment_id, log_date, sensor_id, temperature, vibration,
       (vv * (temperature - mt) ^ 2 - 2 * tv * (temperature - mt) * (vibration - mv)
        + tt * (vibration - mv) ^ 2) / (tt * vv - tv * tv) AS score
FROM measured JOIN models USING (equipment_id)
WHERE log_date >= '2020-01-01' AND score > 13.82
