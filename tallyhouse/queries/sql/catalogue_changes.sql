SELECT * FROM (
  SELECT sku, unnest(['label', 'category', 'unit', 'min_stock', 'supplier_id']) AS field_name,
         if(p.sku IS NULL, 'insert', 'update') AS change_kind,
         unnest([p.label, p.category, p.unit, p.min_stock::VARCHAR, p.supplier_id]) AS old_value,
         unnest([n.label, n.category, n.unit, n.min_stock::VARCHAR, n.supplier_id]) AS new_value
  FROM last_catalogue_rows n LEFT JOIN products p USING (sku))
WHERE old_value IS DISTINCT FROM new_value
