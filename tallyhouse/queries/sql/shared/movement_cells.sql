SELECT row_id, batch_id,
       CASE WHEN schema_version NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN schema_version END AS schema_version,
       CASE WHEN movement_id NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN movement_id END AS movement_id,
       CASE WHEN sku NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN sku END AS sku,
       CASE WHEN movement_type NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN movement_type END AS movement_type,
       CASE WHEN quantity NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN quantity END AS quantity,
       CASE WHEN reason NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN reason END AS reason,
       CASE WHEN occurred_at NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN occurred_at END AS occurred_at
FROM movement_inbox
