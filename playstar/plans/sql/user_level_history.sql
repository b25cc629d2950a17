WITH o AS (SELECT userId, ts, level,
                  lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS prev,
                  row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS rn
           FROM staging_events WHERE userId IS NOT NULL AND level IS NOT NULL),
r AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> level THEN 1 ELSE 0 END)
                  OVER (PARTITION BY userId ORDER BY rn) AS run FROM o)
SELECT CAST(userId AS VARCHAR) AS user_id, level, make_timestamp(arg_min(ts, rn) * 1000) AS valid_from,
       make_timestamp(arg_max(ts, rn) * 1000) AS valid_to, count(*) AS events
FROM r GROUP BY userId, run, level
