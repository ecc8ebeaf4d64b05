SELECT row_id, batch_id,
       CASE WHEN schema_version NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN schema_version END AS schema_version,
       CASE WHEN sku NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN sku END AS sku,
       CASE WHEN label NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN label END AS label,
       CASE WHEN category NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN category END AS category,
       CASE WHEN unit NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN unit END AS unit,
       CASE WHEN min_stock NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN min_stock END AS min_stock,
       CASE WHEN published_at NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN published_at END AS published_at,
       CASE WHEN supplier_id NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN supplier_id END AS supplier_id
FROM catalogue_inbox
