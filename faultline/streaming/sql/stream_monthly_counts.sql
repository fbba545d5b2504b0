SELECT year_month, equipment_id, count(*) AS failures
FROM {{joined_failures}}
WHERE log_date IS NOT NULL
GROUP BY ALL
