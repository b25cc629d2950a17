SELECT CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM songplay_rows GROUP BY ALL
