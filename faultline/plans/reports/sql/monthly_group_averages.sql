-- Each group's mean per month, taken half up to four and then two decimals in whole numbers.
SELECT year_month, group_name AS equipment_group, count(*) AS machines,
       (((20000 * sum(failures) + count(*)) // (2 * count(*)) + 50) // 100)::DOUBLE / 100
           AS avg_amount_failures
FROM {{monthly_machine_counts}}
GROUP BY year_month, group_name
