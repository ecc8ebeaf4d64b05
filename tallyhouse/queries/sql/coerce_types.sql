SELECT * EXCLUDE (schema_version) FROM typed_movements
