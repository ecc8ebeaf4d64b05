WITH centred AS (
  SELECT *, abs(quantity::DOUBLE) AS size, median(abs(quantity::DOUBLE)) OVER w AS median_size
  FROM movements WINDOW w AS (PARTITION BY sku, movement_type) QUALIFY count(*) OVER w >= 10)
SELECT movement_id, sku, movement_type, quantity, median_size,
       (size - median_size)
         / greatest(median(abs(size - median_size)) OVER (PARTITION BY sku, movement_type), 1) AS score
FROM centred QUALIFY abs(score) > 10
