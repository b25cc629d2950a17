SELECT 'songplay' AS table_name, (SELECT count(*) FROM songplay_rows) AS rows
UNION ALL SELECT 'users', (SELECT count(*) FROM build_users)
UNION ALL SELECT 'song', (SELECT count(*) FROM song_dim)
UNION ALL SELECT 'artist', (SELECT count(*) FROM build_artist)
UNION ALL SELECT 'time', (SELECT count(*) FROM songplay_rows)
