SELECT userId AS user_id, sessionId AS session_id,
       make_timestamp(min(ts) * 1000) AS session_start, make_timestamp(max(ts) * 1000) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       (max(ts) - min(ts)) / 1000.0 AS duration_seconds,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listen_seconds
FROM signed_in WHERE sessionId IS NOT NULL GROUP BY ALL
