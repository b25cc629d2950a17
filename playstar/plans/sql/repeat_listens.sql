SELECT userId AS user_id, song, count(*) AS plays,
       make_timestamp(min(ts) * 1000) AS first_play, make_timestamp(max(ts) * 1000) AS last_play
FROM signed_in WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
