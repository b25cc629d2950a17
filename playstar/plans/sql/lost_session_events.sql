WITH present AS (SELECT DISTINCT sessionId AS s, itemInSession AS i FROM staging_events WHERE sessionId IS NOT NULL AND itemInSession >= 0),
numbers AS (SELECT s, unnest(range(0, max(i) + 1)) AS i FROM present GROUP BY s),
lost AS (SELECT s, i, i - row_number() OVER (PARTITION BY s ORDER BY i) AS run FROM (SELECT * FROM numbers EXCEPT SELECT * FROM present)),
runs AS (SELECT s, min(i) AS a, max(i) AS b, count(*) AS n FROM lost GROUP BY s, run)
SELECT s AS session_id, a::INT AS first_item, b::INT AS last_item, n AS lost,
       TIMESTAMP '1970-01-01' + to_milliseconds((SELECT max(ts) FROM staging_events WHERE sessionId = s AND itemInSession = a - 1)) AS time_before,
       TIMESTAMP '1970-01-01' + to_milliseconds((SELECT min(ts) FROM staging_events WHERE sessionId = s AND itemInSession = b + 1)) AS time_after
FROM runs
