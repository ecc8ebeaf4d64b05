SELECT * EXCLUDE (batch_id) FROM valid_catalogue
