WITH uw AS (SELECT DISTINCT userId, CAST(date_trunc('week', event_date) AS DATE) AS wk FROM signed_in),
co AS (SELECT userId, min(wk) AS cohort_week FROM uw GROUP BY userId),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM co GROUP BY cohort_week)
SELECT co.cohort_week, CAST((uw.wk - co.cohort_week) / 7 AS INTEGER) AS week_offset,
       count(*) AS users, any_value(sz.cohort_size) AS cohort_size
FROM uw JOIN co USING (userId) JOIN sz USING (cohort_week)
GROUP BY ALL
