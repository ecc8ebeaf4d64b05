WITH released AS (
  SELECT sku, quantity, min_stock FROM flagged_queue JOIN upserted_products USING (sku)
  WHERE status = 'PENDING' AND NOT in_ledger AND movement_id IS NOT NULL AND movement_type IS NOT NULL
    AND quantity IS NOT NULL AND occurred_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY id) = 1)
SELECT * EXCLUDE (min_stock),
       CASE WHEN stock_after = 0 THEN 'ALERT' WHEN stock_after < min_stock THEN 'WARNING'
            WHEN stock_after >= min_stock THEN 'OK' END AS status_after
FROM (SELECT sku, min_stock, count(*) AS released_rows, coalesce(stock, 0) AS stock_before,
             (coalesce(stock, 0) + sum(quantity))::BIGINT AS stock_after
      FROM released LEFT JOIN summed_ledger USING (sku) GROUP BY sku, min_stock, stock)
