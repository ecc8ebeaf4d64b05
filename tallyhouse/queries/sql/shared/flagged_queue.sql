SELECT *,
       status IS NOT DISTINCT FROM 'PENDING' AND sku IN (SELECT sku FROM products) AND movement_id IS NOT NULL
         AND movement_type IS NOT NULL AND quantity IS NOT NULL AND occurred_at IS NOT NULL AS replayable,
       coalesce(movement_id IN (SELECT movement_id FROM movements), false) AS in_ledger
FROM rejected_movements
