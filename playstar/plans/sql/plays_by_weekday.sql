SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM songplay_rows GROUP BY ALL
