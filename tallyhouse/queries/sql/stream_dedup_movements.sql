SELECT movement_id, batch_id, row_id, sku, movement_type, quantity, occurred_at FROM valid_movements
QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY batch_id, row_id) = 1
