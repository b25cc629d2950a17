SELECT 'staging_events' AS table_name, count(*) FILTER (WHERE reason IS NULL) AS rows,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM staging_events_src
UNION ALL
SELECT 'staging_songs', count(*) FILTER (WHERE reason IS NULL), count(*) FILTER (WHERE reason IS NOT NULL)
FROM staging_songs_src
