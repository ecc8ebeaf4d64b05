SELECT movement_id, sku, movement_type, quantity::INTEGER AS quantity, reason, occurred_at,
       occurred_at::DATE AS occurred_on
FROM typed_history
WHERE movement_id IS NOT NULL AND occurred_at IS NOT NULL AND quantity BETWEEN -2147483648 AND 2147483647
QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY occurred_at, sku, movement_type, quantity, reason) = 1
