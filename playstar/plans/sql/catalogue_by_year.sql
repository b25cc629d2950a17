SELECT year, count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists, avg(duration) AS avg_duration
FROM song_dim GROUP BY year
