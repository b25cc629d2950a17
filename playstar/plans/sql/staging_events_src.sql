-- Typed event columns for every non-blank line, with the reject reason (NULL = accepted).
SELECT file_path, line_no, line, file_modified,
       CASE WHEN NOT is_object THEN 'malformed'
            WHEN (v[5] <> '' AND try_cast(CASE WHEN regexp_full_match(v[5], '-?[0-9]+') THEN v[5] END AS INTEGER) IS NULL)
              OR (v[7] <> '' AND try_cast(CASE WHEN regexp_full_match(v[7], '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN v[7] END AS DOUBLE) IS NULL)
              OR (v[12] <> '' AND try_cast(CASE WHEN regexp_full_match(v[12], '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN v[12] END AS DOUBLE) IS NULL)
              OR (v[13] <> '' AND try_cast(CASE WHEN regexp_full_match(v[13], '-?[0-9]+') THEN v[13] END AS INTEGER) IS NULL)
              OR (v[15] <> '' AND try_cast(CASE WHEN regexp_full_match(v[15], '-?[0-9]+') THEN v[15] END AS INTEGER) IS NULL)
              OR (v[16] <> '' AND try_cast(CASE WHEN regexp_full_match(v[16], '-?[0-9]+') THEN v[16] END AS BIGINT) IS NULL)
              OR (v[18] <> '' AND try_cast(CASE WHEN regexp_full_match(v[18], '-?[0-9]+') THEN v[18] END AS INTEGER) IS NULL)
              THEN 'bad_value'
            WHEN strlen(v[2]) > 12 OR strlen(v[4]) > 1 OR strlen(v[8]) > 8 OR strlen(v[10]) > 8 THEN 'too_long'
       END AS reason,
       v[1] AS artist, v[2] AS auth, v[3] AS firstName, v[4] AS gender,
       try_cast(nullif(v[5], '') AS INTEGER) AS itemInSession, v[6] AS lastName,
       try_cast(nullif(v[7], '') AS DOUBLE) AS length, v[8] AS level, v[9] AS location,
       v[10] AS method, v[11] AS page, try_cast(nullif(v[12], '') AS DOUBLE) AS registration,
       try_cast(nullif(v[13], '') AS INTEGER) AS sessionId, v[14] AS song,
       try_cast(nullif(v[15], '') AS INTEGER) AS status, try_cast(nullif(v[16], '') AS BIGINT) AS ts,
       v[17] AS userAgent, try_cast(nullif(v[18], '') AS INTEGER) AS userId
FROM event_lines
WHERE NOT is_blank
