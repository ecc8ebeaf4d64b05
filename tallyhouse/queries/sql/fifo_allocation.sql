WITH ends AS (
  SELECT *, (sum(abs(quantity::BIGINT))
             OVER (PARTITION BY sku, quantity > 0 ORDER BY occurred_at, movement_id))::BIGINT AS high
  FROM movements WHERE quantity <> 0),
spans AS (SELECT *, high - abs(quantity::BIGINT) AS low FROM ends)
SELECT o.movement_id AS out_id, i.movement_id AS in_id, o.sku, least(o.high, i.high) - greatest(o.low, i.low) AS units,
       (o.occurred_at::DATE - i.occurred_at::DATE)::INTEGER AS held_days
FROM spans o JOIN spans i ON o.sku = i.sku AND o.low < i.high AND i.low < o.high
WHERE o.quantity < 0 AND i.quantity > 0
