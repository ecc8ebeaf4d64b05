SELECT *, floor(1000 * orphan_records / greatest(total_records, 1) + 0.5) / 10 AS orphan_percent
FROM (SELECT count(*) AS total_records, count(*) FILTER (sku LIKE 'SKU-9%') AS orphan_records FROM movement_inbox)
