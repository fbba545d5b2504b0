SELECT dataset, column_name, zero_values, missing_values,
       round_even(1000 * missing_values / n_rows, 0) / 10 AS missing_pct,
       zero_values + missing_values AS zero_missing_values,
       round_even(1000 * zero_missing_values / n_rows, 0) / 10 AS zero_missing_pct, data_type,
       row_number() OVER (PARTITION BY dataset
                          ORDER BY missing_values DESC, column_name)::INT AS position
FROM {{incoming_column_counts}}
WHERE missing_values > 0 AND dataset <> 'log_as_written'
