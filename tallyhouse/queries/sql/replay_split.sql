SELECT id, movement_id, sku, movement_type, quantity, reason, occurred_at, replayable
FROM flagged_queue WHERE status = 'PENDING'
