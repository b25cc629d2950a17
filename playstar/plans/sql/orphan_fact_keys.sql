SELECT 'users' AS dimension, user_id AS key_value, count(*) AS plays FROM songplay_rows
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM build_users) GROUP BY 2
UNION ALL SELECT 'song', song_id, count(*) FROM songplay_rows
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM song_dim) GROUP BY 2
UNION ALL SELECT 'artist', artist_id, count(*) FROM songplay_rows
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM build_artist) GROUP BY 2
