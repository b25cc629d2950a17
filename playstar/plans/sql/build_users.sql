SELECT DISTINCT CAST(userId AS VARCHAR) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM staging_events
WHERE userId IS NOT NULL AND firstName IS NOT NULL AND lastName IS NOT NULL AND level IS NOT NULL
