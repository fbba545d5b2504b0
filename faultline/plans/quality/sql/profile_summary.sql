SELECT dataset, n_columns, coalesce(max(n_rows), 0) AS n_rows,
       (count(*) FILTER (missing_values > 0))::INT AS n_columns_with_missing
FROM (VALUES ('log', 4), ('log_as_written', 4), ('sensor_map', 2)) datasets(dataset, n_columns)
LEFT JOIN {{incoming_column_counts}} USING (dataset)
GROUP BY dataset, n_columns
