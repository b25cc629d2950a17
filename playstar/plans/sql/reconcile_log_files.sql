WITH t AS (SELECT title, count(*) AS records FROM staging_songs WHERE title IS NOT NULL GROUP BY title),
e AS (SELECT file_path, reason, page,
             CASE WHEN ts IS NOT NULL AND userId IS NOT NULL AND level IS NOT NULL AND sessionId IS NOT NULL
                       AND location IS NOT NULL AND userAgent IS NOT NULL THEN coalesce(records, 0) ELSE 0 END AS made
      FROM staging_events_src LEFT JOIN t ON t.title = song),
f AS (SELECT file_path, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_lines, count(*) FILTER (WHERE reason IS NULL) AS loaded_rows,
             count(*) FILTER (WHERE reason IS NULL AND page = 'NextSong') AS plays,
             count(*) FILTER (WHERE reason IS NULL AND page = 'NextSong' AND made = 0) AS lost_plays,
             CAST(coalesce(sum(made) FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS songplay_rows
      FROM e GROUP BY file_path),
l AS (SELECT file_path, count(*) AS lines, count(*) FILTER (WHERE is_blank) AS blank_lines FROM event_lines GROUP BY file_path)
SELECT file_path, lines, blank_lines, coalesce(rejected_lines, 0) AS rejected_lines, coalesce(loaded_rows, 0) AS loaded_rows,
       coalesce(plays, 0) AS plays, coalesce(lost_plays, 0) AS lost_plays, coalesce(songplay_rows, 0) AS songplay_rows
FROM l LEFT JOIN f USING (file_path)
