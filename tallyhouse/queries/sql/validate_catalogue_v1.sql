SELECT row_id, failures = '' AS valid, nullif(failures, '') AS failed_fields
FROM (SELECT *, concat_ws(',', if(schema_version = '1.0', NULL, 'schema_version'), faults) AS failures
      FROM checked_catalogue)
