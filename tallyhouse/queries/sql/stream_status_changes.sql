WITH balances AS (
  SELECT sku, batch_id, stock, min_stock,
         (coalesce(stock, 0) + sum(sum(quantity)) OVER (PARTITION BY sku ORDER BY batch_id))::BIGINT AS stock_after
  FROM new_ledger_rows JOIN products USING (sku) LEFT JOIN summed_ledger USING (sku)
  GROUP BY sku, batch_id, stock, min_stock),
steps AS (SELECT *, lag(stock_after, 1, stock) OVER (PARTITION BY sku ORDER BY batch_id) AS earlier FROM balances)
SELECT sku, batch_id,
       CASE WHEN earlier = 0 THEN 'ALERT' WHEN earlier < min_stock THEN 'WARNING'
            WHEN earlier >= min_stock THEN 'OK' END AS old_status,
       CASE WHEN stock_after = 0 THEN 'ALERT' WHEN stock_after < min_stock THEN 'WARNING'
            WHEN stock_after >= min_stock THEN 'OK' END AS new_status,
       stock_after
FROM steps WHERE old_status IS DISTINCT FROM new_status
