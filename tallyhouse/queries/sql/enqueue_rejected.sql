SELECT * EXCLUDE (row_id, batch_id), 'unknown_sku' AS rejection_reason, TIMESTAMP '2025-07-01' AS rejected_at,
       'PENDING' AS status, batch_id
FROM new_queue_rows
