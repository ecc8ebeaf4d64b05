WITH runs AS (
  SELECT *, sequence_no - row_number() OVER (PARTITION BY sku ORDER BY sequence_no) AS run
  FROM stock_cards WHERE stock_after <= 0),
episodes AS (
  SELECT sku, max(sequence_no) + 1 AS sequence_no, min(occurred_at) AS started_at, count(*) AS movement_count,
         min(stock_after) AS lowest_stock
  FROM runs GROUP BY sku, run)
SELECT sku, row_number() OVER (PARTITION BY sku ORDER BY sequence_no) AS episode_no, started_at,
       occurred_at AS ended_at, movement_count, lowest_stock
FROM episodes LEFT JOIN stock_cards USING (sku, sequence_no)
