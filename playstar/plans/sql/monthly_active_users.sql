WITH um AS (SELECT DISTINCT userId, CAST(date_trunc('month', event_date) AS DATE) AS month_start FROM signed_in),
first AS (SELECT userId, min(month_start) AS month_start FROM um GROUP BY userId)
SELECT a.month_start, a.active_users, coalesce(n.new_users, 0) AS new_users
FROM (SELECT month_start, count(*) AS active_users FROM um GROUP BY month_start) a
LEFT JOIN (SELECT month_start, count(*) AS new_users FROM first GROUP BY month_start) n USING (month_start)
