WITH c AS (SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM songplay_rows
           WHERE song_id IS NOT NULL GROUP BY song_id),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank FROM c)
SELECT rank, song_id, (SELECT min(title) FROM staging_songs s WHERE s.song_id = r.song_id) AS title, plays, listeners
FROM r WHERE rank <= 10
