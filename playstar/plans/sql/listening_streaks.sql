WITH d AS (SELECT userId, event_date AS d, count(*) AS n FROM signed_in WHERE page = 'NextSong' GROUP BY ALL),
g AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY userId ORDER BY d) AS INTEGER) AS grp FROM d)
SELECT userId AS user_id, min(d) AS streak_start, max(d) AS streak_end, CAST(count(*) AS INTEGER) AS days, sum(n) AS plays
FROM g GROUP BY userId, grp
