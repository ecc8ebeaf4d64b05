SELECT date_trunc('hour', occurred_at) AS hour_start, coalesce(category, 'UNKNOWN') AS category,
       count(*) AS movement_count, sum(greatest(quantity, 0))::BIGINT AS units_in,
       -sum(least(quantity, 0))::BIGINT AS units_out
FROM movements LEFT JOIN products USING (sku) GROUP BY 1, 2
