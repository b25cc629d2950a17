WITH r AS (SELECT file_path, line_no, CAST(make_timestamp(ts * 1000) AS DATE) AS event_date,
                  CAST(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '^(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date
           FROM staging_events_src WHERE reason IS NULL AND ts IS NOT NULL)
SELECT file_path, line_no, event_date, file_date, CAST(file_date - event_date AS INTEGER) AS days_late
FROM r WHERE event_date < file_date
