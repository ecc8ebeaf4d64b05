SELECT *, count(*) OVER (PARTITION BY sku) AS rows_applied FROM valid_catalogue
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY batch_id DESC, row_id DESC) = 1
