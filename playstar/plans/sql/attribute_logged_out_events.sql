WITH su AS (SELECT sessionId, count(DISTINCT userId) AS n, min(userId) AS u FROM staging_events
            WHERE sessionId IS NOT NULL AND userId IS NOT NULL GROUP BY sessionId)
SELECT e.sessionId AS session_id, e.ts, e.page, e.auth, CASE WHEN su.n = 1 THEN su.u END AS attributed_user_id
FROM staging_events e LEFT JOIN su USING (sessionId)
WHERE e.userId IS NULL AND e.sessionId IS NOT NULL
