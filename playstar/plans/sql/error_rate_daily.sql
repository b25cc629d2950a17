SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE status >= 400) AS errors,
       count(*) FILTER (WHERE status >= 400) / count(*) AS error_rate
FROM staging_events WHERE ts IS NOT NULL AND status IS NOT NULL GROUP BY ALL
