WITH sent AS (
    SELECT 'catalogue' AS feed, row_id, batch_id, sku AS record_key,
           row_id IN (SELECT row_id FROM valid_catalogue) AS valid, sku IN (SELECT sku FROM products) AS held
    FROM catalogue_cells
    UNION ALL
    SELECT 'movements', row_id, batch_id, movement_id, row_id IN (SELECT row_id FROM valid_movements),
           movement_id IN (SELECT movement_id FROM movements UNION SELECT movement_id FROM rejected_movements)
    FROM movement_cells
),
followed AS (
    SELECT r.feed, r.row_id, r.batch_id, r.record_key, r.held OR count(v.row_id) > 0 AS known,
           min([v.batch_id, v.row_id]) FILTER (v.valid AND (v.batch_id, v.row_id) > (r.batch_id, r.row_id)) AS resend
    FROM sent r LEFT JOIN (FROM sent WHERE valid) v USING (feed, record_key)
    WHERE NOT r.valid
    GROUP BY r.feed, r.row_id, r.batch_id, r.record_key, r.held
)
SELECT f.feed, row_id, f.batch_id, record_key,
       CASE WHEN record_key IS NULL THEN 'untraceable' WHEN resend IS NOT NULL THEN 'resent'
            WHEN known THEN 'known' ELSE 'outstanding' END AS outcome,
       resend[2] AS resent_row_id, (later.modified_at::DATE - earlier.modified_at::DATE)::INT AS wait_days
FROM followed f
LEFT JOIN deliveries earlier ON earlier.batch_id = f.batch_id
LEFT JOIN deliveries later ON later.batch_id = resend[1]
