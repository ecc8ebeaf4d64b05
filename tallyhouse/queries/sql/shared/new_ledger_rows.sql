SELECT * EXCLUDE (known) FROM valid_movements ANTI JOIN movements USING (movement_id) WHERE known
QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY batch_id, row_id) = 1
