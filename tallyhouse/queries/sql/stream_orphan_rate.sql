SELECT *, rejected_records / total_records AS rejection_rate, 5 * rejected_records > total_records AS surge
FROM (SELECT time_bucket(INTERVAL 6 HOUR, occurred_at) - to_hours(back) AS window_start, count(*) AS total_records,
             count(*) FILTER (NOT known) AS rejected_records
      FROM valid_movements, (VALUES (0), (6), (12), (18)) AS shifts (back) GROUP BY 1)
