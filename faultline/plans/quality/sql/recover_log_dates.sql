WITH judged AS (
    SELECT *, CASE WHEN log_date IS NULL THEN 'undated' WHEN log_date < '2010-01-01' THEN 'reset'
                   WHEN log_date > received_at THEN 'ahead' END AS fault,
           CASE WHEN fault IS NULL THEN log_date END AS trusted
    FROM {{cleaned_lines}}
)
SELECT file_id, line_no, sensor_id, log_date, fault,
       greatest(last_value(trusted IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY line_no),
                last_value(trusted IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY line_no DESC))
           AS recovered_date
FROM judged
QUALIFY fault IS NOT NULL AND sensor_id != ''
