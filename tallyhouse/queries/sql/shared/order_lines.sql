SELECT *, count(*) OVER (PARTITION BY sku) AS order_count
FROM (SELECT DISTINCT regexp_extract(reason, 'ORD-[0-9]+') AS order_id, sku
      FROM movements WHERE movement_type = 'OUT' AND regexp_matches(reason, 'ORD-[0-9]'))
