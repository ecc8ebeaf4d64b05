WITH numbered AS (
  SELECT sku, demand, (monday - date_trunc('week', first_day)::DATE) // 7 + 1 AS week_no
  FROM weekly_issues, ledger_span WHERE demand > 0),
weighted AS (
  SELECT sku, demand, week_no - lag(week_no, 1, 0) OVER w AS gap,
         if(row_number() OVER w = 1, 1, 0.1)
           * pow(0.9, count(*) OVER (PARTITION BY sku) - row_number() OVER w) AS weight
  FROM numbered WINDOW w AS (PARTITION BY sku ORDER BY week_no))
SELECT sku, count(*)::INTEGER AS demand_weeks, sum(weight * demand) AS demand_size,
       sum(weight * gap) AS demand_interval, sum(weight * demand) / sum(weight * gap) AS weekly_rate
FROM weighted GROUP BY sku
