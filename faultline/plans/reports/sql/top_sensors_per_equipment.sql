SELECT equipment_id,
       row_number() OVER (PARTITION BY equipment_id
                          ORDER BY count(*) DESC, sensor_id)::INT AS position,
       sensor_id, count(*) AS failures,
       count(*) / sum(count(*)) OVER (PARTITION BY equipment_id) AS share
FROM {{machine_failures}}
WHERE year_month = 202001
GROUP BY equipment_id, sensor_id
QUALIFY position <= 3
