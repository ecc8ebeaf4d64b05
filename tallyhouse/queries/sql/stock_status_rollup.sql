SELECT grouping(p.category, p.unit, p.stock_status)::INTEGER AS rollup_level, coalesce(p.category, 'ALL') AS category,
       coalesce(p.unit, 'ALL') AS unit, coalesce(p.stock_status, 'ALL') AS stock_status, count(*) AS sku_count,
       sum(stock)::BIGINT AS total_stock, sum(greatest(min_stock - stock, 0))::BIGINT AS shortfall
FROM stocked_products p GROUP BY CUBE (p.category, p.unit, p.stock_status) HAVING count(*) > 0
