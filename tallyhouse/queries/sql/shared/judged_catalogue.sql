SELECT * REPLACE (CASE WHEN schema_version = '2.0' THEN supplier_id END AS supplier_id),
       CASE WHEN schema_version IN ('1.0', '2.0') THEN faults ELSE 'schema_version' END AS failed_fields
FROM checked_catalogue
