SELECT regexp_replace(line_text, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '9', 'g') AS shape,
       count(*) AS n_lines, count(DISTINCT file_id) AS n_files,
       min(received_at) AS first_received_at, first(line_text ORDER BY file_id, line_no) AS example
FROM log_lines
GROUP BY shape
