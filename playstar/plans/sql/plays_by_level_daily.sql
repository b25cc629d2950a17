SELECT CAST(start_time AS DATE) AS play_date, level, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM songplay_rows GROUP BY ALL
