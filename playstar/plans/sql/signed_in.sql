SELECT *, CAST(make_timestamp(ts * 1000) AS DATE) AS event_date
FROM staging_events WHERE userId IS NOT NULL AND ts IS NOT NULL
