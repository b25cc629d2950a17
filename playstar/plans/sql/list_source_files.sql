SELECT 'events' AS source, file_path AS path, sum(strlen(line) + 1) AS bytes, count(*) AS lines,
       max(file_modified) AS modified
FROM log_lines GROUP BY file_path
UNION ALL
SELECT 'songs', path, strlen(body), len(string_split(body, chr(10))), NULL FROM track_files
