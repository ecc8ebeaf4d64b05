SELECT sku, date_trunc('week', occurred_at)::DATE AS monday, -sum(quantity)::BIGINT AS demand
FROM movements WHERE movement_type = 'OUT' GROUP BY ALL
