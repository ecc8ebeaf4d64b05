SELECT sku, stock, min_stock FROM stocked_products WHERE stock < min_stock
