SELECT row_id, codes IS NULL AS valid, codes AS rejection_reason
FROM (
  SELECT row_id, coalesce(
    nullif(concat_ws('; ',
      CASE WHEN t.movement_id IS NULL THEN 'movement_id:required'
           WHEN NOT regexp_full_match(t.movement_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
           THEN 'movement_id:pattern' END,
      CASE WHEN t.movement_type IS NULL THEN 'movement_type:required'
           WHEN t.movement_type NOT IN ('IN', 'OUT', 'ADJUST') THEN 'movement_type:allowed' END,
      CASE WHEN c.quantity IS NULL THEN 'quantity:required' WHEN t.quantity IS NULL THEN 'quantity:type'
           WHEN t.quantity NOT BETWEEN -500 AND 500 THEN 'quantity:range' END,
      CASE WHEN length(t.reason) > 200 THEN 'reason:length' END), ''),
    CASE WHEN t.movement_type = 'IN' AND t.quantity <= 0 THEN 'quantity:in_positive' END) AS codes
  FROM typed_movements t JOIN movement_cells c USING (row_id))
