SELECT 'events' AS source, file_path AS path, line_no, reason, line AS raw
FROM staging_events_src WHERE reason IS NOT NULL
UNION ALL
SELECT 'songs', path, CAST(NULL AS INTEGER), reason, body
FROM staging_songs_src WHERE reason IS NOT NULL
