SELECT * FROM (
  SELECT coalesce(m.movement_id, h.movement_id) AS movement_id,
         CASE WHEN count(h.sku) = 0 THEN 'missing_in_history' WHEN count(m.sku) = 0 THEN 'missing_in_ledger'
              WHEN bool_or(h.sku <> m.sku OR h.movement_type <> m.movement_type OR h.quantity <> m.quantity
                           OR h.occurred_at IS DISTINCT FROM m.occurred_at) THEN 'differs'
              WHEN count(*) > 1 THEN 'repeated' END AS issue,
         count(h.sku) AS history_rows,
         (coalesce(sum(h.quantity), 0) - coalesce(max(m.quantity), 0))::BIGINT AS quantity_gap
  FROM movements m FULL JOIN typed_history h ON m.movement_id = h.movement_id GROUP BY 1)
WHERE movement_id IS NOT NULL AND issue IS NOT NULL
