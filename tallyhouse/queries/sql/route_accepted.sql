SELECT * EXCLUDE (known) FROM valid_movements WHERE known
