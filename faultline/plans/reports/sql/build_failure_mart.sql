WITH shares AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY sensor_id) AS share
    FROM {{assignments}} JOIN {{listed_machines}} USING (equipment_id)
)
SELECT year_month, equipment_id, code, group_name, count(*) AS failures,
       sum(coalesce(share, 1)) AS allocated_failures
FROM {{dated_failures}} LEFT JOIN shares USING (sensor_id)
GROUP BY ALL
