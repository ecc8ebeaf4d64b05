SELECT row_id, movement_type, quantity, failed_fields AS broken_rule
FROM judged_movements WHERE failed_fields IN ('quantity_zero', 'out_positive')
