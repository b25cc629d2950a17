WITH v AS (SELECT DISTINCT artist_id, artist_location, artist_latitude, artist_longitude FROM staging_songs
           WHERE artist_id IS NOT NULL)
SELECT artist_id, count(*) AS variants, list_sort(list(DISTINCT artist_location) FILTER (WHERE artist_location IS NOT NULL)) AS locations
FROM v GROUP BY artist_id HAVING count(*) > 1
