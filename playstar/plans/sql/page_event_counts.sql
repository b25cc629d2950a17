SELECT page, auth, count(*) AS events, count(DISTINCT userId) AS users, count(DISTINCT sessionId) AS sessions
FROM staging_events GROUP BY page, auth
