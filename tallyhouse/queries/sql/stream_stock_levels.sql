SELECT sku, stock AS current_stock, movement_count, occurred_at AS last_occurred_at, movement_id AS last_movement_id,
       stock_status
FROM stocked_products JOIN stock_cards USING (sku) WHERE sequence_no = movement_count
