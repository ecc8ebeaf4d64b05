SELECT row_id, batch_id, sku, label, category, unit, min_stock, published_at, supplier_id
FROM judged_catalogue WHERE failed_fields IS NULL
