SELECT j.batch_id, count(known) AS total_records, count(*) FILTER (NOT known) AS rejected_records,
       count(*) FILTER (NOT known) / greatest(count(known), 1) AS rejection_rate,
       count(failed_fields) AS invalid_records
FROM judged_movements j LEFT JOIN valid_movements USING (row_id) GROUP BY j.batch_id
