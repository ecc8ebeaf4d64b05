WITH ranked AS (
  SELECT *, row_number() OVER w AS pick_rank, sum(picks) OVER w AS so_far, sum(picks) OVER () AS total
  FROM (SELECT sku, count(*) AS picks FROM movements WHERE movement_type = 'OUT' GROUP BY sku)
  WINDOW w AS (ORDER BY picks DESC, sku))
SELECT sku, picks, pick_rank, so_far / total AS cumulative_share,
       CASE WHEN 100 * (so_far - picks) < 80 * total THEN 'A'
            WHEN 100 * (so_far - picks) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
