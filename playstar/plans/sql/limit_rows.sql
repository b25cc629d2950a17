SELECT file_path, line_no, line FROM log_lines
WHERE file_path IN (SELECT DISTINCT file_path FROM log_lines ORDER BY file_path LIMIT 5) AND line_no <= 3
