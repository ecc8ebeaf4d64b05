SELECT row_id, batch_id, movement_id, sku, movement_type, quantity, reason, occurred_at,
       sku IN (SELECT sku FROM products) AS known
FROM judged_movements WHERE failed_fields IS NULL
