SELECT batch_id, count(*) AS row_count, count(*) FILTER (v1) AS valid_v1, count(*) FILTER (v2) AS valid_v2,
       count(supplier_id) FILTER (v2) AS with_supplier, count(supplier_id) FILTER (v1) AS supplier_dropped
FROM (SELECT *, faults IS NULL AND schema_version = '1.0' AS v1,
             faults IS NULL AND schema_version IN ('1.0', '2.0') AS v2
      FROM checked_catalogue)
GROUP BY batch_id
