WITH cells AS (
  SELECT 'movements' AS feed, row_id,
         unnest(['movement_id', 'sku', 'movement_type', 'quantity', 'occurred_at']) AS column_name,
         unnest([movement_id, sku, movement_type, quantity, occurred_at]) AS cell,
         unnest([36, 20, 10, NULL, NULL]) AS longest
  FROM movement_cells
  UNION ALL
  SELECT 'catalogue', row_id,
         unnest(['sku', 'label', 'category', 'unit', 'min_stock', 'published_at', 'supplier_id']),
         unnest([sku, label, category, unit, min_stock, published_at, supplier_id]),
         unnest([20, 200, 20, 10, NULL, NULL, 50])
  FROM catalogue_cells)
SELECT feed, row_id, column_name, 'not_null' AS rule FROM cells WHERE cell IS NULL AND column_name <> 'supplier_id'
UNION ALL
SELECT feed, row_id, column_name, 'length' FROM cells WHERE length(cell) > longest
UNION ALL
(SELECT 'movements', row_id, 'movement_id', 'primary_key' FROM movement_cells WHERE movement_id IS NOT NULL
 QUALIFY count(*) OVER (PARTITION BY movement_id) > 1 OR movement_id IN (SELECT movement_id FROM movements))
UNION ALL
(SELECT 'catalogue', row_id, 'sku', 'primary_key' FROM catalogue_cells WHERE sku IS NOT NULL
 QUALIFY count(*) OVER (PARTITION BY batch_id, sku) > 1)
UNION ALL
SELECT 'movements', row_id, 'sku', 'foreign_key' FROM movement_cells ANTI JOIN products USING (sku)
WHERE sku IS NOT NULL
