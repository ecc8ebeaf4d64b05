WITH issued AS (
  SELECT sku, category, date_trunc('month', occurred_at) AS opens, -sum(quantity)::BIGINT AS qty
  FROM movements JOIN products USING (sku) WHERE movement_type = 'OUT' GROUP BY ALL)
SELECT strftime(i.opens, '%Y-%m') AS month, i.category,
       (row_number() OVER (PARTITION BY i.opens, i.category ORDER BY i.qty DESC, i.sku))::INTEGER AS rank_no,
       i.sku, i.qty AS issued_qty, coalesce(p.qty, 0) AS previous_qty
FROM issued i LEFT JOIN issued p ON i.sku = p.sku AND p.opens + INTERVAL 1 MONTH = i.opens
QUALIFY rank_no <= 10
