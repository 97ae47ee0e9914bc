SELECT DISTINCT 'starmart_staging' AS table_schema, table_name FROM staged_columns
