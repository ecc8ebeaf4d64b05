SELECT * EXCLUDE (known) FROM valid_movements ANTI JOIN rejected_movements USING (movement_id) WHERE NOT known
QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY batch_id, row_id) = 1
