WITH cells AS (
  SELECT 'catalogue' AS feed, * FROM (UNPIVOT catalogue_cells ON COLUMNS(* EXCLUDE (row_id, batch_id)))
  UNION ALL
  SELECT 'movements', * FROM (UNPIVOT movement_cells ON COLUMNS(* EXCLUDE (row_id, batch_id)))),
counts AS (SELECT feed, name AS column_name, value, count(*) AS n FROM cells GROUP BY ALL),
listed AS (
  SELECT 'catalogue' AS feed, count(*) AS row_count,
         unnest(['schema_version', 'sku', 'label', 'category', 'unit', 'min_stock', 'published_at', 'supplier_id'])
         AS column_name
  FROM catalogue_inbox
  UNION ALL
  SELECT 'movements', count(*),
         unnest(['schema_version', 'movement_id', 'sku', 'movement_type', 'quantity', 'reason', 'occurred_at'])
  FROM movement_inbox)
SELECT feed, column_name, row_count, (row_count - coalesce(sum(n), 0))::BIGINT AS missing_count,
       count(n) AS distinct_count, min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) AS top_value, coalesce(max(n), 0) AS top_count
FROM listed LEFT JOIN counts USING (feed, column_name) GROUP BY feed, column_name, row_count
