SELECT *, row_number() OVER w AS sequence_no, (sum(quantity) OVER w)::BIGINT AS stock_after
FROM movements WINDOW w AS (PARTITION BY sku ORDER BY occurred_at, movement_id)
