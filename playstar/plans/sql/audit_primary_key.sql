SELECT 'users' AS table_name, user_id AS key_value, count(*) AS occurrences FROM build_users GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'song', song_id, count(*) FROM song_dim GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'artist', artist_id, count(*) FROM build_artist GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S.%g'), count(*) FROM songplay_rows GROUP BY 2 HAVING count(*) > 1
