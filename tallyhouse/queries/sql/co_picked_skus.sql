SELECT *, shared_orders * (SELECT count(DISTINCT order_id) FROM order_lines) / (orders_a * orders_b) AS lift
FROM order_pairs
