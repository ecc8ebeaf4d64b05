SELECT movement_id, * EXCLUDE (movement_id) FROM new_ledger_rows
