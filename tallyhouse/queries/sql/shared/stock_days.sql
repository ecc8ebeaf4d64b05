SELECT sku, stock_date, coalesce(net, 0)::BIGINT AS net_qty,
       (sum(net) OVER (PARTITION BY sku ORDER BY stock_date))::BIGINT AS closing_stock
FROM (SELECT sku, unnest(generate_series(min(occurred_at)::DATE, max(today), INTERVAL 1 DAY))::DATE AS stock_date
      FROM movements, ledger_span GROUP BY sku)
LEFT JOIN (SELECT sku, occurred_at::DATE AS stock_date, sum(quantity) AS net FROM movements GROUP BY ALL)
  USING (sku, stock_date)
