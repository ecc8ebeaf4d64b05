WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(occurred_at))::TIMESTAMP, max(inserted_at), INTERVAL 1 MONTH))
         AS opens
  FROM movements),
counted AS (
  SELECT *, coalesce(inserted_at >= opens + INTERVAL 1 MONTH + INTERVAL 1 DAY, false) AS late
  FROM months JOIN movements ON occurred_at < opens + INTERVAL 1 MONTH)
SELECT sku, strftime(opens, '%Y-%m') AS month, count(*) FILTER (late) AS late_rows,
       sum(if(late, 0, quantity))::BIGINT AS reported_stock, sum(quantity)::BIGINT AS restated_stock
FROM counted GROUP BY ALL HAVING bool_or(late)
