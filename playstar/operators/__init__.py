"""Generic operators: keys, constraints, joins, star builders, table storage, sequences,
sketches and graph algorithms."""
