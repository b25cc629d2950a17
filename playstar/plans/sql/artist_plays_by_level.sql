WITH f AS (SELECT artist_id, level, user_id, min(start_time) AS first, count(*) AS n
           FROM songplay_rows WHERE artist_id IS NOT NULL GROUP BY ALL)
SELECT artist_id, (SELECT min(artist_name) FROM staging_songs s WHERE s.artist_id = f.artist_id) AS artist_name, level,
       CAST(sum(n) AS BIGINT) AS plays, count(*) AS listeners,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM songplay_rows p WHERE p.user_id = f.user_id
                                      AND p.level <> f.level AND p.start_time > f.first)) AS switched
FROM f GROUP BY artist_id, level
