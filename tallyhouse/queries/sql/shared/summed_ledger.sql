SELECT sku, sum(quantity)::BIGINT AS stock, count(*) AS movement_count FROM movements GROUP BY sku
