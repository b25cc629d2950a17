SELECT CAST(start_time AS DATE) AS play_date, count(*) AS rows FROM songplay_rows GROUP BY 1
