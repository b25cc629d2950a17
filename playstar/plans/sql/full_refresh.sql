SELECT 'staging_events' AS table_name, (SELECT count(*) FROM staging_events) AS rows
UNION ALL SELECT 'staging_songs', (SELECT count(*) FROM staging_songs)
UNION ALL SELECT * FROM star_counts
