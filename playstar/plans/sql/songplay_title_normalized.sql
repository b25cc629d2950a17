SELECT make_timestamp(e.ts * 1000) AS start_time, CAST(e.userId AS VARCHAR) AS user_id, e.level,
       s.song_id, s.artist_id, CAST(e.sessionId AS VARCHAR) AS session_id, e.location, e.userAgent AS user_agent
FROM staging_events e JOIN staging_songs s
  ON lower(regexp_replace(s.title, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(e.song, '^\s+|\s+$', '', 'g'))
WHERE e.ts IS NOT NULL AND e.userId IS NOT NULL AND e.level IS NOT NULL
  AND e.sessionId IS NOT NULL AND e.location IS NOT NULL AND e.userAgent IS NOT NULL
