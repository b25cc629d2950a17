-- The title-only inner join: one row per (event, catalogue record) with song = title.
SELECT make_timestamp(e.ts * 1000) AS start_time,
       CAST(e.userId AS VARCHAR) AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS VARCHAR) AS session_id, e.location, e.userAgent AS user_agent
FROM staging_events e JOIN staging_songs s ON s.title = e.song
