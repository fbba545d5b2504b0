WITH steps AS (
    SELECT year_month, 'stored' AS step FROM {{dated_failures}}
    UNION ALL
    SELECT year_month, 'mapped'
    FROM {{dated_failures}} LEFT JOIN equipment_sensors USING (sensor_id)
    UNION ALL
    SELECT year_month, CASE WHEN NOT is_mapped THEN 'unmapped'
                            WHEN equipment_id IS NULL THEN 'unknown' ELSE 'attributed' END
    FROM {{joined_failures}}
)
SELECT year_month, count(*) FILTER (step = 'stored') AS stored_rows,
       count(*) FILTER (step = 'mapped') - stored_rows AS added_by_map,
       count(*) FILTER (step NOT IN ('stored', 'mapped')) - count(*) FILTER (step = 'mapped')
           AS added_by_equipment,
       stored_rows + added_by_map + added_by_equipment AS total_of_failures,
       count(*) FILTER (step = 'unmapped') AS unmapped,
       count(*) FILTER (step = 'unknown') AS unknown_equipment,
       count(*) FILTER (step = 'attributed') AS attributed
FROM steps
GROUP BY year_month
