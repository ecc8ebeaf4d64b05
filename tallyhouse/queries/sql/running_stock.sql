SELECT movement_id, sku, sequence_no, stock_after,
       CASE WHEN min_stock IS NULL THEN NULL WHEN stock_after = 0 THEN 'ALERT'
            WHEN stock_after < min_stock THEN 'WARNING' ELSE 'OK' END AS stock_status
FROM stock_cards LEFT JOIN products USING (sku)
