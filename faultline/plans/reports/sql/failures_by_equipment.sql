SELECT equipment_id, count(*) AS failures FROM {{month_failures_enriched}} GROUP BY equipment_id
