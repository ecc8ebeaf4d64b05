WITH lows AS (
  SELECT *, -least(min(stock_after) OVER (PARTITION BY sku ORDER BY sequence_no), 0) AS uncovered FROM stock_cards),
steps AS (
  SELECT *, uncovered - lag(uncovered, 1, 0) OVER (PARTITION BY sku ORDER BY sequence_no) AS deficit FROM lows)
SELECT sku, sum(quantity)::BIGINT AS book_stock, sum(quantity + deficit)::BIGINT AS shelf_stock,
       sum(deficit)::BIGINT AS uncovered_qty, count(*) FILTER (deficit > 0) AS uncovered_movements,
       min(occurred_at) FILTER (deficit > 0) AS first_uncovered_at
FROM steps GROUP BY sku
