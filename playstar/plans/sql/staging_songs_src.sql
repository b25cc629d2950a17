SELECT path, body,
       CASE WHEN NOT is_object THEN 'malformed'
            WHEN (v[1] <> '' AND try_cast(CASE WHEN regexp_full_match(v[1], '-?[0-9]+') THEN v[1] END AS INTEGER) IS NULL)
              OR (v[3] <> '' AND try_cast(CASE WHEN regexp_full_match(v[3], '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN v[3] END AS DOUBLE) IS NULL)
              OR (v[4] <> '' AND try_cast(CASE WHEN regexp_full_match(v[4], '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN v[4] END AS DOUBLE) IS NULL)
              OR (v[9] <> '' AND try_cast(CASE WHEN regexp_full_match(v[9], '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN v[9] END AS DOUBLE) IS NULL)
              OR (v[10] <> '' AND try_cast(CASE WHEN regexp_full_match(v[10], '-?[0-9]+') THEN v[10] END AS INTEGER) IS NULL)
              THEN 'bad_value'
       END AS reason,
       try_cast(nullif(v[1], '') AS INTEGER) AS num_songs, v[2] AS artist_id,
       try_cast(nullif(v[3], '') AS DOUBLE) AS artist_latitude,
       try_cast(nullif(v[4], '') AS DOUBLE) AS artist_longitude, v[5] AS artist_location,
       v[6] AS artist_name, v[7] AS song_id, v[8] AS title,
       try_cast(nullif(v[9], '') AS DOUBLE) AS duration, try_cast(nullif(v[10], '') AS INTEGER) AS year
FROM song_files
