WITH pauses AS (
  SELECT *, occurred_at > lag(occurred_at) OVER (PARTITION BY sku ORDER BY occurred_at) + INTERVAL 30 MINUTE AS paused
  FROM movements WHERE movement_type = 'OUT')
SELECT sku, min(occurred_at) AS session_start, max(occurred_at) AS session_end, count(*) AS picks,
       -sum(quantity)::BIGINT AS issued_qty
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY sku ORDER BY occurred_at) AS session_no FROM pauses)
GROUP BY sku, session_no
