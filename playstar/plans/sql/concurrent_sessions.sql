WITH s AS (SELECT userId AS user_id, sessionId AS session_id, make_timestamp(min(ts) * 1000) AS a, make_timestamp(max(ts) * 1000) AS b
           FROM signed_in WHERE sessionId IS NOT NULL GROUP BY ALL)
SELECT x.user_id, x.session_id AS session_a, y.session_id AS session_b,
       greatest(x.a, y.a) AS overlap_start, least(x.b, y.b) AS overlap_end
FROM s x JOIN s y ON x.user_id = y.user_id AND x.session_id < y.session_id AND greatest(x.a, y.a) <= least(x.b, y.b)
