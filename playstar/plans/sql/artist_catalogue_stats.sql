SELECT d.artist_id, (SELECT min(artist_name) FROM staging_songs s WHERE s.artist_id = d.artist_id) AS name,
       count(DISTINCT song_id) AS songs, avg(duration) AS avg_duration,
       min(year) FILTER (WHERE year > 0) AS first_year, max(year) FILTER (WHERE year > 0) AS last_year
FROM song_dim d GROUP BY d.artist_id
