SELECT id, movement_id, sku,
       CASE WHEN status = 'PENDING' AND in_ledger THEN 'REPLAYED'
            WHEN status = 'PENDING' AND sku NOT IN (SELECT sku FROM products) AND rejected_at < TIMESTAMP '2024-07-01'
            THEN 'ABANDONED' ELSE status END AS status,
       if(movement_id IS NULL, 1, count(*) OVER (PARTITION BY movement_id)) AS copies
FROM flagged_queue QUALIFY movement_id IS NULL OR id = min(id) OVER (PARTITION BY movement_id)
