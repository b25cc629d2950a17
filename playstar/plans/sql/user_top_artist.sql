WITH pa AS (SELECT userId, artist, count(*) AS plays FROM staging_events
            WHERE page = 'NextSong' AND userId IS NOT NULL AND artist IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY plays DESC, artist) AS rn,
             sum(plays) OVER (PARTITION BY userId) AS total FROM pa)
SELECT userId AS user_id, artist, plays, plays / total AS share FROM r WHERE rn = 1
