WITH t AS (SELECT DISTINCT title FROM staging_songs WHERE title IS NOT NULL),
n AS (SELECT DISTINCT lower(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS k FROM t)
SELECT song, count(*) AS events, count(DISTINCT userId) AS users,
       lower(regexp_replace(song, '^\s+|\s+$', '', 'g')) IN (SELECT k FROM n) AS near_match
FROM staging_events WHERE song IS NOT NULL AND song NOT IN (SELECT title FROM t) GROUP BY song
