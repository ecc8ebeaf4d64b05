SELECT d.batch_id, file_name, count(row_id) - count(failed_fields) AS valid, count(failed_fields) AS rejected,
       file_name NOT LIKE '%.csv' AS skipped
FROM deliveries d LEFT JOIN judged_catalogue j ON d.batch_id = j.batch_id AND file_name LIKE '%.csv'
WHERE feed = 'catalogue' GROUP BY d.batch_id, file_name
