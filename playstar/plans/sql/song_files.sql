SELECT path, body,
       json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object,
       CASE WHEN json_valid(body) THEN json_extract_string(body, ['$."num_songs"', '$."artist_id"',
         '$."artist_latitude"', '$."artist_longitude"', '$."artist_location"', '$."artist_name"',
         '$."song_id"', '$."title"', '$."duration"', '$."year"']) END AS v
FROM track_files
