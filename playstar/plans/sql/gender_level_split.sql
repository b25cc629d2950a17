SELECT gender, level, count(DISTINCT userId) AS users FROM staging_events WHERE userId IS NOT NULL GROUP BY ALL
