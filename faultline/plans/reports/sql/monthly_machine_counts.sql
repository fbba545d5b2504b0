-- The joined rows of each month and listed machine.
SELECT year_month, equipment_id, min(code) AS code, min(group_name) AS group_name,
       count(*) AS failures
FROM {{joined_failures}}
WHERE equipment_id IS NOT NULL AND year_month IS NOT NULL
GROUP BY year_month, equipment_id
