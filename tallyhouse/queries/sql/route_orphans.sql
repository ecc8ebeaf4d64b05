SELECT * EXCLUDE (known), 'unknown_sku' AS rejection_reason FROM valid_movements WHERE NOT known
