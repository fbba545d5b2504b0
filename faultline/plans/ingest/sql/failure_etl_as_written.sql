WITH failures AS (
    SELECT *
    FROM {{clean_log_as_written}}
    WHERE greatest(length(sensor_id), length(temperature), length(vibration), 0) <= 100
),
equipment_sensors AS {{loaded_sensor_map}},
equipment AS {{loaded_equipment}}
SELECT 'total_failures' AS report, 1 AS position, NULL::VARCHAR AS label,
       total_of_failures::DOUBLE AS amount
FROM {{total_failures}}
UNION ALL
SELECT 'max_failing_code', 1, fault_equipment, NULL FROM {{max_failing_code}}
UNION ALL
SELECT 'avg_failures_by_group_as_written', position, equipment_group, avg_amount_failures
FROM {{avg_failures_by_group_as_written}}
