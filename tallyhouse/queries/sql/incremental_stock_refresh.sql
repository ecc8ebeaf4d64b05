SELECT *, (sum(net_qty) OVER (PARTITION BY sku ORDER BY load_date))::BIGINT AS stock_after
FROM (SELECT sku, coalesce(inserted_at, occurred_at)::DATE AS load_date, count(*) AS movement_count,
             sum(quantity)::BIGINT AS net_qty
      FROM movements GROUP BY ALL)
