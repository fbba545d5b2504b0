WITH old_answers AS {{monthly_reports_backfill}},
merged_failures AS MATERIALIZED (
    SELECT * EXCLUDE (loaded_at) FROM failures
    UNION ALL
    (FROM {{clean_log}}
     EXCEPT SELECT log_date, sensor_id, temperature, vibration FROM {{dedupe_failures}})
), merged_equipment AS MATERIALIZED (
    SELECT * EXCLUDE (outcome) FROM {{upsert_equipment}}
), new_answers AS (
    WITH failures AS (FROM merged_failures), equipment AS (FROM merged_equipment),
    equipment_sensors AS (
        SELECT DISTINCT equipment_id, sensor_id FROM {{read_sensor_map}}
        WHERE length(sensor_id) <= 100 AND length(equipment_id) <= 100
    )
    FROM {{monthly_reports_backfill}}
)
SELECT coalesce(o.year_month, n.year_month) AS year_month, coalesce(o.report, n.report) AS report,
       o.position AS old_position, n.position AS new_position, o.label AS old_label,
       n.label AS new_label, o.amount AS old_amount, n.amount AS new_amount,
       CASE WHEN o.report IS NULL THEN 'added'
            WHEN n.report IS NULL THEN 'removed'
            WHEN o.label IS DISTINCT FROM n.label OR o.amount != n.amount THEN 'changed'
            ELSE 'unchanged' END AS outcome
FROM old_answers o FULL JOIN new_answers n
    ON o.year_month = n.year_month AND o.report = n.report
   AND (o.report != 'avg_failures_by_group' OR o.label IS NOT DISTINCT FROM n.label)
