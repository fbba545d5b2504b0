SELECT max(code) AS fault_equipment FROM {{month_failures_enriched}}
