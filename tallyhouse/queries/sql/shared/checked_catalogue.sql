SELECT *, nullif(concat_ws(',',
    CASE WHEN regexp_full_match(sku, 'SKU-\p{Nd}{5}') IS NOT TRUE THEN 'sku' END,
    CASE WHEN (length(label) BETWEEN 3 AND 200) IS NOT TRUE THEN 'label' END,
    CASE WHEN (category IN ('FOOD', 'ELEC', 'TOOLS', 'CLOTHING', 'OTHER')) IS NOT TRUE THEN 'category' END,
    CASE WHEN (unit IN ('PCS', 'KG', 'L', 'BOX')) IS NOT TRUE THEN 'unit' END,
    CASE WHEN (min_stock >= 0) IS NOT TRUE THEN 'min_stock' END,
    CASE WHEN published_at IS NULL THEN 'published_at' END), '') AS faults
FROM (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(min_stock, '[+-]?\d+(\.0+)?')
         THEN TRY_CAST(split_part(min_stock, '.', 1) AS INTEGER) END AS min_stock,
    CASE WHEN regexp_full_match(published_at,
            '(\d{4}-\d{2}-\d{2})([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
         THEN TRY_CAST(regexp_replace(published_at, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END AS published_at)
  FROM catalogue_cells)
