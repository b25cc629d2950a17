SELECT event_date, count(DISTINCT userId) AS active_users, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM signed_in GROUP BY event_date
