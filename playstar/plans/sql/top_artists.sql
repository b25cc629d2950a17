WITH c AS (SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM songplay_rows
           WHERE artist_id IS NOT NULL GROUP BY artist_id),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INTEGER) AS rank FROM c)
SELECT rank, artist_id, (SELECT min(artist_name) FROM staging_songs s WHERE s.artist_id = r.artist_id) AS artist_name,
       plays, listeners
FROM r WHERE rank <= 10
