WITH months AS (
  SELECT sku, strftime(stock_date, '%Y-%m') AS month, arg_min(closing_stock - net_qty, stock_date) AS opening_stock,
         arg_max(closing_stock, stock_date) AS closing_stock
  FROM stock_days GROUP BY ALL)
SELECT s.sku, month, opening_stock,
       coalesce(sum(quantity) FILTER (movement_type = 'IN'), 0)::BIGINT AS in_qty,
       coalesce(sum(quantity) FILTER (movement_type = 'OUT'), 0)::BIGINT AS out_qty,
       coalesce(sum(quantity) FILTER (movement_type NOT IN ('IN', 'OUT') AND quantity > 0), 0)::BIGINT AS gain_qty,
       coalesce(sum(quantity) FILTER (movement_type NOT IN ('IN', 'OUT') AND quantity < 0), 0)::BIGINT AS loss_qty,
       closing_stock
FROM months s LEFT JOIN movements m ON s.sku = m.sku AND month = strftime(occurred_at, '%Y-%m') GROUP BY ALL
