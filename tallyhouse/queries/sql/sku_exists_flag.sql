SELECT row_id, m.sku, (p.sku IS NOT NULL)::INTEGER AS sku_exists
FROM movement_inbox m LEFT JOIN products p ON m.sku = p.sku
