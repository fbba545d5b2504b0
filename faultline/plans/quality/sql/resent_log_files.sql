SELECT file_id, min(file_id) OVER (PARTITION BY lines) AS original_file_id, len(lines) AS n_lines
FROM (SELECT file_id, list(line_text ORDER BY line_no) AS lines FROM log_lines GROUP BY file_id)
QUALIFY file_id > original_file_id
