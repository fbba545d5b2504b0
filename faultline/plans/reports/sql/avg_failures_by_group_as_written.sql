SELECT equipment_group, avg_amount_failures,
       row_number() OVER (ORDER BY machines, equipment_group NULLS FIRST)::INT AS position
FROM {{monthly_group_averages}}
WHERE year_month = 202001
