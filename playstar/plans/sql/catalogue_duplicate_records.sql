SELECT song_id, title, artist_id, count(*) AS copies, list_sort(list(path)) AS paths
FROM staging_songs_src WHERE reason IS NULL
GROUP BY num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name, song_id, title, duration, year
HAVING count(*) >= 2
