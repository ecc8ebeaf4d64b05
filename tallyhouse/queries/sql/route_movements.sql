SELECT row_id, if(known, 'accepted', 'orphan') AS route, known::INTEGER AS sku_exists,
       row_id NOT IN (SELECT row_id FROM new_ledger_rows UNION ALL SELECT row_id FROM new_queue_rows) AS repeated
FROM valid_movements
UNION ALL
SELECT row_id, 'invalid', NULL, false FROM judged_movements WHERE failed_fields IS NOT NULL
