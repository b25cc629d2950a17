SELECT * FROM staging_events
