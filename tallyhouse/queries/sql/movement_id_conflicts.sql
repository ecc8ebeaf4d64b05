SELECT movement_id, count(DISTINCT (sku, movement_type, quantity, occurred_at)) AS contents,
       count(row_id) AS inbox_rows,
       bool_or(row_id IS NULL) AS in_ledger, min(quantity) AS min_quantity, max(quantity) AS max_quantity
FROM (SELECT * FROM movements UNION ALL BY NAME SELECT * FROM valid_movements)
GROUP BY movement_id HAVING contents > 1
