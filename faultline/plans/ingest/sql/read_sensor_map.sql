WITH files AS (
    SELECT file_id,
        list_filter(string_split_regex(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n'),
                    lambda line: trim(line, ' ') <> '') AS lines
    FROM sensor_map_files
), records AS (
    SELECT file_id, n,
        list_transform(regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1), lambda x:
            if(regexp_full_match(x, '"(?:[^"]|"")*"'), replace(x[2:-2], '""', '"'), x)) AS fields
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM files)
), headers AS (
    SELECT file_id, list_transform(fields, lambda x: replace(x, ' ', '')) AS header
    FROM records
    WHERE n = 1
), bodies AS (
    SELECT file_id, list_transform(fields, lambda x:
        if(x IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, x)) AS fields
    FROM records
    WHERE n > 1
)
SELECT file_id, fields[list_position(header, 'equipment_id')] AS equipment_id,
       fields[list_position(header, 'sensor_id')] AS sensor_id
FROM bodies JOIN headers USING (file_id)
WHERE len(list_filter(header, lambda x: x = 'equipment_id')) = 1
  AND len(list_filter(header, lambda x: x = 'sensor_id')) = 1
