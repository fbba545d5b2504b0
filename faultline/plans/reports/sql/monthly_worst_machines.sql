-- The machine that failed most in each month.
SELECT year_month, code AS fault_equipment, count(*) AS failures
FROM {{joined_failures}}
WHERE equipment_id IS NOT NULL AND year_month IS NOT NULL
GROUP BY year_month, code, equipment_id
QUALIFY row_number() OVER (PARTITION BY year_month ORDER BY count(*) DESC, code NULLS LAST) = 1
