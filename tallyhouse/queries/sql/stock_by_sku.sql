SELECT sku, sum(quantity)::BIGINT AS current_stock FROM typed_movements WHERE sku IS NOT NULL GROUP BY sku
