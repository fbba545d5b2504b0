SELECT year_month, group_name,
       row_number() OVER (PARTITION BY year_month, group_name
                          ORDER BY failures DESC, equipment_id)::INT AS position,
       equipment_id, code, failures
FROM {{monthly_machine_counts}}
QUALIFY position <= 3
