WITH r AS (SELECT title, count(*) AS records, count(DISTINCT song_id) AS song_ids, count(DISTINCT artist_id) AS artist_ids
           FROM staging_songs WHERE title IS NOT NULL GROUP BY title HAVING count(*) > 1),
e AS (SELECT song AS title, count(*) AS events FROM staging_events WHERE song IS NOT NULL GROUP BY song)
SELECT title, records, song_ids, artist_ids, events, records * events AS fact_rows FROM r JOIN e USING (title)
