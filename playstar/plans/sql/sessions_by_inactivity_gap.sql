WITH o AS (SELECT userId, ts, page, lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS prev FROM signed_in),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 1800000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT userId AS user_id, make_timestamp(min(ts) * 1000) AS session_start,
       make_timestamp(max(ts) * 1000) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM s GROUP BY userId, sid
