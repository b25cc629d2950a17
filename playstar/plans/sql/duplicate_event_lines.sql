SELECT userId, sessionId, itemInSession, ts, page, count(*) AS copies, count(DISTINCT file_path) AS files
FROM staging_events_src WHERE reason IS NULL
GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
         registration, sessionId, song, status, ts, userAgent, userId
HAVING count(*) >= 2
