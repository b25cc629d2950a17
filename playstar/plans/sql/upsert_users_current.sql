WITH r AS (
  SELECT CAST(userId AS VARCHAR) AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         make_timestamp(ts * 1000) AS updated_at,
         row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST, sessionId DESC NULLS LAST,
                            itemInSession DESC NULLS LAST, level DESC NULLS LAST, firstName DESC NULLS LAST,
                            lastName DESC NULLS LAST, gender DESC NULLS LAST) AS rn
  FROM staging_events
  WHERE userId IS NOT NULL AND firstName IS NOT NULL AND lastName IS NOT NULL AND level IS NOT NULL)
SELECT user_id, first_name, last_name, gender, level, updated_at FROM r WHERE rn = 1
