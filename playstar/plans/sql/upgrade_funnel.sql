WITH u AS (SELECT userId, min(ts) FILTER (WHERE page = 'Upgrade') AS fv,
                  max(ts) FILTER (WHERE page = 'Submit Upgrade') AS ls
           FROM signed_in GROUP BY userId)
SELECT CAST(date_trunc('month', make_timestamp(fv * 1000)) AS DATE) AS month_start, count(*) AS viewers,
       count(*) FILTER (WHERE ls >= fv) AS converted,
       count(*) FILTER (WHERE ls >= fv) / count(*) AS conversion_rate
FROM u WHERE fv IS NOT NULL GROUP BY ALL
