SELECT id, movement_id, sku, quantity, if(replayable, 'REPLAYED', status) AS status,
       if(replayable, TIMESTAMP '2025-07-01', rejected_at) AS rejected_at,
       replayable AND NOT in_ledger AND id = min(id) OVER (PARTITION BY movement_id, replayable) AS inserted
FROM flagged_queue
