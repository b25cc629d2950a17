WITH arrived AS (SELECT path, min(delivered_at) AS since FROM track_deliveries GROUP BY path),
records AS (SELECT title, coalesce(since, '-infinity'::TIMESTAMP) AS since FROM staging_songs_src LEFT JOIN arrived USING (path) WHERE title IS NOT NULL AND reason IS NULL)
SELECT file_path, line_no, song, file_modified AS play_arrived, min(since) AS record_arrived, count(*) AS gained_rows
FROM (SELECT DISTINCT * FROM staging_events_src) JOIN records ON title = song
WHERE reason IS NULL AND ts IS NOT NULL AND userId IS NOT NULL AND level IS NOT NULL AND sessionId IS NOT NULL AND location IS NOT NULL AND userAgent IS NOT NULL
GROUP BY file_path, line_no, song, file_modified
HAVING min(since) > file_modified
