SELECT * EXCLUDE (id) FROM valid_lines
