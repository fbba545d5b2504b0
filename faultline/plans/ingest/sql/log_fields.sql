-- The log lines that aren't blank, with their six text fields.
SELECT * EXCLUDE (f), f[1] AS log_date, f[2] AS error, f[3] AS sensor_id, f[4] AS to_drop_column,
       f[5] AS temperature, f[6] AS vibration
FROM (
    SELECT *, list_transform(string_split(line_text, chr(9)), lambda x:
        if(x IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, x)) AS f
    FROM log_lines
    WHERE trim(line_text, ' ') <> ''
)
