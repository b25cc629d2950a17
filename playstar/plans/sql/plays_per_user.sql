SELECT userId AS user_id, count(*) AS plays, count(DISTINCT song) AS distinct_songs,
       coalesce(sum(length), 0.0) AS listen_seconds,
       make_timestamp(min(ts) * 1000) AS first_play, make_timestamp(max(ts) * 1000) AS last_play
FROM signed_in WHERE page = 'NextSong' GROUP BY userId
