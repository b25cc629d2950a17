-- Every log line with its blank flag, strict-object flag and the text at each of the 18 paths
-- of the event path list, in the list's order (DuckDB needs constant paths, so the list's
-- entries are written out here).
SELECT l.file_path, l.line_no, l.line, l.file_modified,
       regexp_full_match(l.line, '\s*') AS is_blank,
       json_valid(l.line) AND CASE WHEN json_valid(l.line) THEN json_type(l.line) = 'OBJECT' ELSE false END AS is_object,
       CASE WHEN json_valid(l.line) THEN json_extract_string(l.line, [
         '$."artist"', '$."auth"', '$."firstName"', '$."gender"', '$."itemInSession"',
         '$."lastName"', '$."length"', '$."level"', '$."location"', '$."method"', '$."page"',
         '$."registration"', '$."sessionId"', '$."song"', '$."status"', '$."ts"',
         '$."userAgent"', '$."userId"']) END AS v
FROM log_lines l
