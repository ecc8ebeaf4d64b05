WITH states AS (
  SELECT sku, label, category, unit, min_stock, supplier_id, NULL::BIGINT AS from_batch FROM products
  UNION ALL
  (SELECT sku, label, category, unit, min_stock, supplier_id, batch_id FROM valid_catalogue
   QUALIFY row_number() OVER (PARTITION BY sku, batch_id ORDER BY row_id DESC) = 1)),
starts AS (
  SELECT * FROM (SELECT *, [label, category, unit, min_stock::VARCHAR, supplier_id] AS state FROM states)
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sku ORDER BY from_batch NULLS FIRST))
SELECT sku, (row_number() OVER w)::INTEGER AS version_no, label, category, unit, min_stock, supplier_id, from_batch,
       lead(from_batch) OVER w AS to_batch
FROM starts WINDOW w AS (PARTITION BY sku ORDER BY from_batch NULLS FIRST)
