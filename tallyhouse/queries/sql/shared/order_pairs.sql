SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS shared_orders, a.order_count AS orders_a, b.order_count AS orders_b
FROM order_lines a JOIN order_lines b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY ALL HAVING count(*) >= 3
