SELECT * EXCLUDE (entry_position) FROM availability
