SELECT strftime(occurred_at, '%Y-%m') AS month, category, unit, coalesce(supplier_id, 'UNKNOWN') AS supplier_id,
       count(*) AS movement_count, count(DISTINCT sku) AS sku_count,
       sum(if(movement_type = 'IN', quantity, 0))::BIGINT AS in_qty,
       sum(if(movement_type = 'OUT', quantity, 0))::BIGINT AS out_qty,
       sum(if(movement_type = 'ADJUST', quantity, 0))::BIGINT AS adjust_qty, sum(quantity)::BIGINT AS net_qty
FROM movements JOIN products USING (sku) GROUP BY 1, 2, 3, 4
