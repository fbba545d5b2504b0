SELECT year_month, 'total_failures' AS report, 1 AS position, NULL::VARCHAR AS label,
       count(*)::DOUBLE AS amount
FROM {{joined_failures}}
WHERE year_month IS NOT NULL
GROUP BY year_month
UNION ALL
SELECT year_month, 'most_failing_equipment', 1, fault_equipment, failures
FROM {{monthly_worst_machines}}
UNION ALL
SELECT year_month, 'avg_failures_by_group',
       row_number() OVER (PARTITION BY year_month
                          ORDER BY avg_amount_failures, equipment_group NULLS FIRST)::INT,
       equipment_group, avg_amount_failures
FROM {{monthly_group_averages}}
