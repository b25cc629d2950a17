WITH best AS (SELECT title, artist_name, song_id, artist_id,
                     row_number() OVER (PARTITION BY title, artist_name ORDER BY song_id NULLS LAST, artist_id NULLS LAST) AS rn
              FROM staging_songs WHERE title IS NOT NULL AND artist_name IS NOT NULL)
SELECT make_timestamp(e.ts * 1000) AS start_time, CAST(e.userId AS VARCHAR) AS user_id, e.level,
       b.song_id, b.artist_id, CAST(e.sessionId AS VARCHAR) AS session_id, e.location,
       e.userAgent AS user_agent, e.itemInSession AS item_in_session
FROM staging_events e LEFT JOIN (SELECT * FROM best WHERE rn = 1) b ON b.title = e.song AND b.artist_name = e.artist
WHERE e.page = 'NextSong' AND e.ts IS NOT NULL AND e.userId IS NOT NULL AND e.level IS NOT NULL
  AND e.sessionId IS NOT NULL AND e.location IS NOT NULL AND e.userAgent IS NOT NULL
