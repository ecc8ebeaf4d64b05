WITH inflows AS (
  SELECT sku, stock, today - occurred_at::DATE AS age,
         greatest(0, least(quantity, stock + quantity
           - sum(quantity) OVER (PARTITION BY sku ORDER BY occurred_at DESC, movement_id))) AS units
  FROM movements JOIN summed_ledger USING (sku), ledger_span WHERE quantity > 0 AND stock > 0)
SELECT sku, stock, sum(if(age <= 30, units, 0))::BIGINT AS units_0_30,
       sum(if(age BETWEEN 31 AND 90, units, 0))::BIGINT AS units_31_90,
       sum(if(age BETWEEN 91 AND 180, units, 0))::BIGINT AS units_91_180,
       sum(if(age > 180, units, 0))::BIGINT AS units_over_180, sum(units * age) / stock AS mean_age_days
FROM inflows GROUP BY sku, stock
