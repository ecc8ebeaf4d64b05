SELECT sku, stock AS current_stock, min_stock, stock_status FROM stocked_products
