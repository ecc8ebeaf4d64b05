WITH activity AS (
  SELECT sku, count(quantity) AS moves, coalesce(sum(quantity), 0)::BIGINT AS stock,
         max(occurred_at) FILTER (movement_type = 'OUT') AS last_issue_at
  FROM products LEFT JOIN movements USING (sku) GROUP BY sku),
aged AS (SELECT *, (today - last_issue_at::DATE)::INTEGER AS idle_days FROM activity, ledger_span)
SELECT sku,
       CASE WHEN moves = 0 THEN 'never_moved' WHEN idle_days IS NULL THEN 'never_issued' ELSE 'idle' END AS dormancy,
       stock, last_issue_at, idle_days
FROM aged WHERE moves = 0 OR (stock > 0 AND (idle_days IS NULL OR idle_days >= 90))
