SELECT m.row_id, m.sku, occurred_at, published_at, category, min_stock, supplier_id
FROM valid_movements m
LEFT JOIN (SELECT * FROM valid_catalogue UNION ALL BY NAME SELECT * FROM products) p
  ON m.sku = p.sku AND published_at <= occurred_at
QUALIFY row_number()
  OVER (PARTITION BY m.row_id ORDER BY published_at DESC, p.batch_id DESC NULLS LAST, p.row_id DESC) = 1
