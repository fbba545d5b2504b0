-- DuckDB allows trailing commas and keeps the first of a repeated key; the job does neither.
WITH arrays AS (
    SELECT file_id, json_extract(if(json_valid(file_text), file_text, '[]'), '$[*]') AS items
    FROM equipment_files
)
SELECT file_id, item ->> 'equipment_id' AS equipment_id, item ->> 'code' AS code,
       item ->> 'group_name' AS group_name
FROM (
    SELECT file_id, unnest(items) AS item
    FROM arrays
    WHERE len(list_filter(items, lambda x: json_type(x) IS DISTINCT FROM 'OBJECT')) = 0
)
