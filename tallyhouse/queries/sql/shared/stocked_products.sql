SELECT *, CASE WHEN stock = 0 THEN 'ALERT' WHEN stock < min_stock THEN 'WARNING'
               WHEN stock >= min_stock THEN 'OK' END AS stock_status
FROM summed_ledger JOIN products USING (sku)
