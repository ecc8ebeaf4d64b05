SELECT p.* EXCLUDE (inserted_at), batch_id AS last_batch_id, coalesce(rows_applied, 0) AS rows_applied
FROM upserted_products p LEFT JOIN last_catalogue_rows USING (sku)
