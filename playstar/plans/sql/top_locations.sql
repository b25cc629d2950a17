WITH c AS (SELECT location, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM songplay_rows GROUP BY location),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY plays DESC, location) AS INTEGER) AS rank FROM c)
SELECT rank, location, plays, listeners FROM r WHERE rank <= 10
