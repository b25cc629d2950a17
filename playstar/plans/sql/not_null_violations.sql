WITH u AS (SELECT DISTINCT CAST(userId AS VARCHAR) AS user_id, firstName AS first_name, lastName AS last_name,
                  gender, level FROM staging_events WHERE userId IS NOT NULL),
s AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM staging_songs WHERE song_id IS NOT NULL),
a AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location, artist_latitude, artist_longitude
      FROM staging_songs WHERE artist_id IS NOT NULL),
c AS (
  SELECT 'songplay' AS table_name, 'start_time' AS column_name, count(*) FILTER (WHERE start_time IS NULL) AS violations FROM songplay_pairs
  UNION ALL SELECT 'songplay', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM songplay_pairs
  UNION ALL SELECT 'songplay', 'level', count(*) FILTER (WHERE level IS NULL) FROM songplay_pairs
  UNION ALL SELECT 'songplay', 'session_id', count(*) FILTER (WHERE session_id IS NULL) FROM songplay_pairs
  UNION ALL SELECT 'songplay', 'location', count(*) FILTER (WHERE location IS NULL) FROM songplay_pairs
  UNION ALL SELECT 'songplay', 'user_agent', count(*) FILTER (WHERE user_agent IS NULL) FROM songplay_pairs
  UNION ALL SELECT 'users', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM u
  UNION ALL SELECT 'users', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM u
  UNION ALL SELECT 'users', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM u
  UNION ALL SELECT 'users', 'level', count(*) FILTER (WHERE level IS NULL) FROM u
  UNION ALL SELECT 'song', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM s
  UNION ALL SELECT 'song', 'title', count(*) FILTER (WHERE title IS NULL) FROM s
  UNION ALL SELECT 'song', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM s
  UNION ALL SELECT 'artist', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM a
  UNION ALL SELECT 'artist', 'name', count(*) FILTER (WHERE name IS NULL) FROM a)
SELECT * FROM c WHERE violations > 0
