SELECT movement_id, lag(movement_id) OVER w AS previous_id, sku, quantity,
       epoch_us(occurred_at) - epoch_us(lag(occurred_at) OVER w) AS gap_microseconds
FROM movements
WINDOW w AS (PARTITION BY sku, movement_type, quantity, reason ORDER BY occurred_at, movement_id)
QUALIFY gap_microseconds <= 60000000
