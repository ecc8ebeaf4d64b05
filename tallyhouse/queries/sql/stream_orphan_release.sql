SELECT row_id, movement_id, sku, m.batch_id AS held_batch, released_batch,
       if(released_batch IS NULL, 'PENDING', 'REPLAYED') AS status,
       (r.modified_at::DATE - h.modified_at::DATE)::INTEGER AS wait_days
FROM valid_movements m
LEFT JOIN (SELECT sku, min(batch_id) AS released_batch FROM valid_catalogue GROUP BY sku) USING (sku)
LEFT JOIN deliveries h ON h.batch_id = m.batch_id
LEFT JOIN deliveries r ON r.batch_id = released_batch
WHERE NOT known AND (released_batch IS NULL OR released_batch > m.batch_id)
