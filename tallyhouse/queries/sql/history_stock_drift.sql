SELECT sku, coalesce(stock, 0) AS ledger_stock, coalesce(copied, 0) AS history_stock,
       coalesce(copied, 0) - coalesce(stock, 0) AS drift,
       CASE WHEN stock = 0 THEN 'ALERT' WHEN stock < min_stock THEN 'WARNING'
            WHEN stock >= min_stock THEN 'OK' END AS ledger_status,
       CASE WHEN copied = 0 THEN 'ALERT' WHEN copied < min_stock THEN 'WARNING'
            WHEN copied >= min_stock THEN 'OK' END AS history_status
FROM products LEFT JOIN summed_ledger USING (sku)
LEFT JOIN (SELECT sku, sum(quantity)::BIGINT AS copied FROM movements_history GROUP BY sku) USING (sku)
WHERE coalesce(copied, 0) <> coalesce(stock, 0)
