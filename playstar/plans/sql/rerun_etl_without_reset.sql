SELECT table_name, rows * CASE table_name WHEN 'songplay' THEN 5 WHEN 'time' THEN 6 ELSE 2 END AS rows
FROM full_refresh
