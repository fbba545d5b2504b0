SELECT file_id, if(min(l.received_at) < '2020-02-01', 1, 2) AS load_run, count(*) AS n_lines,
       count(c.line_no) AS rows_loaded, count(c.line_no) - count(log_date) AS rows_without_date,
       min(log_date) AS first_log_date, max(log_date) AS last_log_date
FROM log_lines l LEFT JOIN {{cleaned_lines}} c USING (file_id, line_no)
GROUP BY file_id
