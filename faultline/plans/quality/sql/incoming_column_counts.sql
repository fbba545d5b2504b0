-- Missing and zero values in each column of the three incoming datasets.
WITH cells AS (
    SELECT unnest([
        {dataset: 'log', column_name: 'log_date', data_type: 'timestamp_ntz',
         missing: log_date IS NULL, zero: false},
        ('log', 'sensor_id', 'string', sensor_id IS NULL, false),
        ('log', 'temperature', 'double', temperature IS NULL, temperature = 0),
        ('log', 'vibration', 'double', vibration IS NULL, vibration = 0),
        ('log_as_written', 'log_date', 'timestamp_ntz', scrubbed_date IS NULL, false),
        ('log_as_written', 'sensor_id', 'string', sensor_id IS NULL, false),
        ('log_as_written', 'temperature', 'string', scrubbed_temperature IS NULL, false),
        ('log_as_written', 'vibration', 'string', scrubbed_vibration IS NULL, false)
    ], recursive := true)
    FROM {{cleaned_lines}}
    UNION ALL
    SELECT 'sensor_map', unnest(['equipment_id', 'sensor_id']), 'string',
           unnest([equipment_id IS NULL, sensor_id IS NULL]), false
    FROM {{read_sensor_map}}
)
SELECT dataset, column_name, data_type, count(*) AS n_rows,
       count(*) FILTER (missing) AS missing_values, count(*) FILTER (zero) AS zero_values
FROM cells
GROUP BY ALL
