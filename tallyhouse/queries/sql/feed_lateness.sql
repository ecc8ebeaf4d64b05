SELECT batch_id, count(*) AS row_count, count(*) FILTER (delay < 0) AS future_rows,
       count(*) FILTER (delay > 7 * 86400) AS late_rows, list_sort(list(delay))[(count(*) + 1) // 2] AS median_lag,
       list_sort(list(delay))[(95 * count(*) + 99) // 100] AS p95_lag, max(delay) AS max_lag
FROM (SELECT batch_id, (epoch_us(modified_at) - epoch_us(occurred_at)) / 1e6 AS delay
      FROM valid_movements JOIN deliveries USING (batch_id))
GROUP BY batch_id
