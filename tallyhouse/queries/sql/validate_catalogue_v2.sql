SELECT row_id, failures = '' AS valid, nullif(failures, '') AS failed_fields,
       CASE WHEN failures = '' THEN supplier_id END AS supplier_id
FROM (SELECT *, concat_ws(',', if(schema_version IN ('1.0', '2.0'), NULL, 'schema_version'), faults) AS failures
      FROM checked_catalogue)
