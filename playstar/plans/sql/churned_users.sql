WITH c AS (SELECT userId, ts, level, registration,
                  row_number() OVER (PARTITION BY userId ORDER BY ts, level DESC) AS rn
           FROM signed_in WHERE page = 'Cancellation Confirmation')
SELECT c.userId AS user_id, make_timestamp(c.ts * 1000) AS churn_time, c.level,
       (SELECT count(*) FROM signed_in p WHERE p.userId = c.userId AND p.page = 'NextSong' AND p.ts < c.ts) AS plays_before,
       CAST(floor((c.ts - c.registration) / 86400000) AS INTEGER) AS days_registered
FROM c WHERE rn = 1
