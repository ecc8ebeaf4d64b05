SELECT id, movement_id, sku, movement_type, quantity, reason, occurred_at
FROM rejected_movements WHERE status = 'PENDING'
