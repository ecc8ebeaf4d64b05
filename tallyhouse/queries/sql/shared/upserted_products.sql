SELECT sku, n.label, n.category, n.unit, n.min_stock, n.supplier_id, n.published_at,
       CASE WHEN p.sku IS NULL THEN TIMESTAMP '2025-07-01' ELSE p.inserted_at END AS inserted_at
FROM last_catalogue_rows n LEFT JOIN products p USING (sku)
UNION ALL
SELECT sku, label, category, unit, min_stock, supplier_id, published_at, inserted_at
FROM products ANTI JOIN last_catalogue_rows USING (sku)
