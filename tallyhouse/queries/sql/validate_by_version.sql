SELECT row_id, failed_fields IS NULL AS valid, failed_fields, v.min_stock, v.published_at, v.supplier_id
FROM judged_catalogue LEFT JOIN valid_catalogue v USING (row_id)
