WITH p AS (SELECT DISTINCT artist, userId FROM staging_events WHERE page = 'NextSong' AND userId IS NOT NULL AND artist IS NOT NULL),
n AS (SELECT artist, count(*) AS listeners FROM p GROUP BY artist),
c AS (SELECT a.artist, b.artist AS related_artist, count(*) AS common_listeners FROM p a JOIN p b ON a.userId = b.userId AND a.artist <> b.artist GROUP BY ALL HAVING count(*) >= 2),
r AS (SELECT c.*, common_listeners / (x.listeners + y.listeners - common_listeners) AS similarity FROM c JOIN n x ON x.artist = c.artist JOIN n y ON y.artist = c.related_artist)
SELECT artist, (row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, common_listeners DESC, related_artist))::INT AS rank, related_artist, common_listeners, similarity
FROM r QUALIFY rank <= 10
