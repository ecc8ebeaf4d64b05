WITH RECURSIVE entries AS (
  SELECT movement_id, quantity,
         CASE WHEN contains(reason, 'REF:') THEN substr(reason, strpos(reason, 'REF:') + 4) END AS cites
  FROM movements),
descent AS (
  SELECT movement_id, quantity, movement_id AS root_id, 0 AS depth, cites IS NOT NULL AS dangling
  FROM entries WHERE cites IS NULL OR cites NOT IN (SELECT movement_id FROM movements)
  UNION ALL
  SELECT e.movement_id, e.quantity, root_id, depth + 1, dangling
  FROM descent d JOIN entries e ON e.cites = d.movement_id)
SELECT movement_id, root_id, depth, dangling, net_quantity
FROM entries
LEFT JOIN (SELECT *, (sum(quantity) OVER (PARTITION BY root_id))::BIGINT AS net_quantity FROM descent)
  USING (movement_id)
WHERE cites IS NOT NULL
