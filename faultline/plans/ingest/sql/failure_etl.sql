WITH failures AS {{loaded_failures}},
equipment_sensors AS {{loaded_sensor_map}},
equipment AS {{loaded_equipment}}
SELECT 'total_failures' AS report, 1 AS position, NULL::VARCHAR AS label,
       total_of_failures::DOUBLE AS amount
FROM {{total_failures}}
UNION ALL
SELECT 'most_failing_equipment', 1, fault_equipment, failures FROM {{most_failing_equipment}}
UNION ALL
SELECT 'avg_failures_by_group', position, equipment_group, avg_amount_failures
FROM {{avg_failures_by_group}}
