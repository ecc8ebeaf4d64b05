SELECT * FROM movements
UNION ALL
SELECT * EXCLUDE (row_id, batch_id), TIMESTAMP '2025-07-01' FROM new_ledger_rows
