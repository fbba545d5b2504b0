WITH stored_columns(table_name, column_name, data_type) AS (
    VALUES ('failures', 'log_date', 'timestamp_ntz'), ('failures', 'sensor_id', 'string'),
           ('failures', 'temperature', 'double'), ('failures', 'vibration', 'double'),
           ('failures', 'loaded_at', 'timestamp_ntz'),
           ('equipment_sensors', 'equipment_id', 'string'),
           ('equipment_sensors', 'sensor_id', 'string'), ('equipment', 'equipment_id', 'string'),
           ('equipment', 'code', 'string'), ('equipment', 'group_name', 'string')
), cells(table_name, column_name, cell) AS (
    SELECT 'failures', unnest(['log_date', 'sensor_id', 'temperature', 'vibration', 'loaded_at']),
           unnest([log_date::VARCHAR, sensor_id,
                   nullif(if(temperature = 0, '0', temperature::VARCHAR), 'nan'),
                   nullif(if(vibration = 0, '0', vibration::VARCHAR), 'nan'), loaded_at::VARCHAR])
    FROM failures
    UNION ALL
    SELECT 'equipment_sensors', unnest(['equipment_id', 'sensor_id']),
           unnest([equipment_id, sensor_id])
    FROM equipment_sensors
    UNION ALL
    SELECT 'equipment', unnest(['equipment_id', 'code', 'group_name']),
           unnest([equipment_id, code, group_name])
    FROM equipment
)
SELECT table_name, column_name, data_type, count(cells.table_name) AS n_rows,
       n_rows - count(cell) AS missing_values,
       count(*) FILTER (data_type = 'double' AND cell = '0') AS zero_values,
       count(*) FILTER (cell = '') AS empty_values, count(DISTINCT cell) AS distinct_values,
       (max(length(cell)) FILTER (data_type = 'string'))::INT AS max_length
FROM stored_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, data_type
