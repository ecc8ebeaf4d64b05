SELECT 'movement' AS entry_kind, movement_id AS entry_id, sku, quantity::BIGINT AS quantity, occurred_at,
       1::BIGINT AS source_rows
FROM movements WHERE occurred_at >= TIMESTAMP '2024-07-01'
UNION ALL
SELECT 'opening', sku, sku, sum(quantity)::BIGINT, TIMESTAMP '2024-07-01', count(*)
FROM movements WHERE occurred_at < TIMESTAMP '2024-07-01' GROUP BY sku
