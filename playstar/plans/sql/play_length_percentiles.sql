SELECT level, count(*) AS plays,
       quantile_disc(length, 0.5) AS p50, quantile_disc(length, 0.9) AS p90, quantile_disc(length, 0.99) AS p99,
       avg(length) AS mean_length
FROM staging_events WHERE page = 'NextSong' AND length IS NOT NULL AND level IS NOT NULL GROUP BY level
