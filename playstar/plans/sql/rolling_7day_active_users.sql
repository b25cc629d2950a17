WITH ud AS (SELECT DISTINCT userId, event_date AS d FROM signed_in),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS event_date FROM ud)
SELECT c.event_date,
       (SELECT count(*) FROM ud WHERE ud.d = c.event_date) AS active_users_1d,
       (SELECT count(DISTINCT userId) FROM ud WHERE ud.d BETWEEN c.event_date - 6 AND c.event_date) AS active_users_7d
FROM cal c
