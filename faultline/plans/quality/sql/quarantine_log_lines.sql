SELECT file_id, line_no, line_text,
    CASE WHEN len(string_split(line_text, chr(9))) < 6 THEN 'short_line'
         WHEN log_date IS NULL THEN 'bad_date'
         WHEN coalesce(length(sensor_id), 0) NOT BETWEEN 1 AND 100 THEN 'bad_sensor'
         WHEN temperature IS NULL OR vibration IS NULL THEN 'bad_reading' END AS reason
FROM {{cleaned_lines}}
WHERE reason IS NOT NULL
