SELECT row_id, failed_fields IS NULL AS valid, failed_fields, v.quantity, v.occurred_at
FROM judged_movements LEFT JOIN valid_movements v USING (row_id)
