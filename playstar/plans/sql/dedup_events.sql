SELECT DISTINCT * FROM staging_events
