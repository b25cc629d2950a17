WITH e AS (SELECT DISTINCT * FROM staging_events WHERE sessionId IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL),
m AS (SELECT sessionId, page AS from_page,
             lead(page) OVER (PARTITION BY sessionId ORDER BY ts, itemInSession NULLS FIRST, page) AS to_page FROM e)
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT sessionId) AS sessions
FROM m WHERE to_page IS NOT NULL GROUP BY ALL
