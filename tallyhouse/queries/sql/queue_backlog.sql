SELECT sku, count(*) AS pending_movements, coalesce(sum(quantity), 0)::BIGINT AS net_qty,
       min(rejected_at) AS oldest_rejected_at,
       ((SELECT max(rejected_at)::DATE FROM rejected_movements) - min(rejected_at)::DATE)::INTEGER AS wait_days,
       sku IN (SELECT sku FROM products) AS sku_known
FROM (SELECT * FROM rejected_movements WHERE status = 'PENDING'
      QUALIFY movement_id IS NULL OR row_number() OVER (PARTITION BY movement_id ORDER BY id) = 1)
GROUP BY sku
