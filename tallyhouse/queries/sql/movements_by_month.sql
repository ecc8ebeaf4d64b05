SELECT strftime(occurred_at, '%Y-%m') AS month, movement_type, count(*) AS nb, sum(quantity)::BIGINT AS total_qty
FROM typed_movements WHERE occurred_at IS NOT NULL AND movement_type IS NOT NULL GROUP BY ALL
