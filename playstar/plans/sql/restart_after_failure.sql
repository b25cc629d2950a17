SELECT * FROM full_refresh
