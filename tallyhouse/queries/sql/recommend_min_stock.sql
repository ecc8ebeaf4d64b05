WITH weeks AS (
  SELECT sku, unnest(generate_series(date_trunc('week', min(occurred_at))::DATE, max(today), INTERVAL 7 DAY))::DATE
         AS monday
  FROM movements, ledger_span GROUP BY sku),
demands AS (
  SELECT sku, greatest(coalesce(demand, 0), 0) AS units FROM weeks LEFT JOIN weekly_issues USING (sku, monday))
SELECT sku, count(*)::INTEGER AS week_count, min_stock,
       list_sort(list(units))[(95 * count(*) + 99) // 100] AS suggested_min_stock,
       (count(*) FILTER (units > min_stock))::INTEGER AS weeks_over_min
FROM demands JOIN products USING (sku) GROUP BY sku, min_stock
