SELECT sku, day_count, average_stock, issued_qty,
       CASE WHEN average_stock > 0 THEN issued_qty / average_stock END AS turnover,
       CASE WHEN issued_qty > 0 THEN greatest(stock, 0) * day_count / issued_qty END AS days_of_cover
FROM (SELECT sku, count(*)::INTEGER AS day_count, avg(closing_stock) AS average_stock FROM stock_days GROUP BY sku)
JOIN (SELECT sku, sum(quantity) AS stock, -sum(if(movement_type = 'OUT', quantity, 0))::BIGINT AS issued_qty
      FROM movements GROUP BY sku) USING (sku)
