WITH RECURSIVE links AS (
  SELECT unnest([sku_a, sku_b]) AS a, unnest([sku_b, sku_a]) AS b
  FROM order_pairs WHERE 10 * shared_orders >= orders_a + orders_b - shared_orders),
reach (sku, other) AS (SELECT DISTINCT sku, sku FROM order_lines UNION SELECT sku, b FROM reach JOIN links ON other = a)
SELECT sku, min(other) AS zone_sku, count(*) AS zone_size FROM reach GROUP BY sku
