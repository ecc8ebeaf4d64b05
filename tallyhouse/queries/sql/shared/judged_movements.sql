SELECT *, coalesce(
    nullif(concat_ws(',',
        CASE WHEN schema_version IS DISTINCT FROM '1.0' THEN 'schema_version' END,
        CASE WHEN movement_id IS NULL THEN 'movement_id' END,
        CASE WHEN regexp_full_match(sku, 'SKU-\p{Nd}{5}') IS NOT TRUE THEN 'sku' END,
        CASE WHEN (movement_type IN ('IN', 'OUT', 'ADJUST')) IS NOT TRUE THEN 'movement_type' END,
        CASE WHEN quantity IS NULL THEN 'quantity' END,
        CASE WHEN (length(reason) <= 500) IS NOT TRUE THEN 'reason' END,
        CASE WHEN occurred_at IS NULL THEN 'occurred_at' END), ''),
    CASE WHEN quantity = 0 THEN 'quantity_zero'
         WHEN movement_type = 'OUT' AND quantity > 0 THEN 'out_positive' END) AS failed_fields
FROM typed_movements
