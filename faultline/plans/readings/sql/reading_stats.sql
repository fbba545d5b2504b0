SELECT equipment_id, count(*) AS n_rows, avg(temperature) AS mean_temperature,
       avg(vibration) AS mean_vibration,
       stddev_samp(temperature) * (min(temperature) < max(temperature))::INT AS sd_temperature,
       stddev_samp(vibration) * (min(vibration) < max(vibration))::INT AS sd_vibration,
       if(sd_temperature > 0 AND sd_vibration > 0, corr(temperature, vibration), NULL)
           AS correlation
FROM {{machine_failures}}
WHERE isfinite(temperature) AND isfinite(vibration)
GROUP BY equipment_id
