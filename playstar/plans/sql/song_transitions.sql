WITH d AS (SELECT DISTINCT * FROM staging_events),
p AS (SELECT userId, sessionId, song AS from_song,
             lead(song) OVER (PARTITION BY userId, sessionId ORDER BY ts, itemInSession, song) AS to_song
      FROM d WHERE page = 'NextSong' AND userId IS NOT NULL AND sessionId IS NOT NULL
        AND song IS NOT NULL AND ts IS NOT NULL)
SELECT from_song, to_song, count(*) AS transitions, count(DISTINCT (userId, sessionId)) AS sessions
FROM p WHERE to_song IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
