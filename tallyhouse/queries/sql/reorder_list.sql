SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY order_qty DESC, sku) AS supplier_rank,
       count(*) OVER (PARTITION BY supplier_id) AS supplier_lines
FROM (SELECT sku, supplier_id, coalesce(s.stock, 0) AS stock, min_stock - coalesce(s.stock, 0) AS order_qty
      FROM products LEFT JOIN summed_ledger s USING (sku))
WHERE order_qty > 0
