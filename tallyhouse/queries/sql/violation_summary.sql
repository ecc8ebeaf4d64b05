WITH verdicts AS (
  SELECT *, count(*) OVER (PARTITION BY feed, batch_id) AS delivered
  FROM (SELECT 'catalogue' AS feed, batch_id, row_id, failed_fields FROM judged_catalogue
        UNION ALL SELECT 'movements', batch_id, row_id, failed_fields FROM judged_movements))
SELECT feed, batch_id, violation, count(*) AS failed_rows, count(*) / delivered AS failed_share,
       min(row_id) AS example_row_id
FROM (SELECT *, unnest(string_split(failed_fields, ',')) AS violation FROM verdicts)
GROUP BY feed, batch_id, violation, delivered
