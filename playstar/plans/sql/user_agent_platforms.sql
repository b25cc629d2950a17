SELECT CASE WHEN contains(userAgent, 'iPhone') THEN 'iPhone' WHEN contains(userAgent, 'iPad') THEN 'iPad'
            WHEN contains(userAgent, 'Macintosh') THEN 'Mac' WHEN contains(userAgent, 'Windows') THEN 'Windows'
            WHEN contains(userAgent, 'Linux') THEN 'Linux' ELSE 'other' END AS platform,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays, count(DISTINCT userId) AS users
FROM staging_events WHERE userId IS NOT NULL AND userAgent IS NOT NULL GROUP BY ALL
