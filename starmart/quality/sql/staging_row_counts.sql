SELECT DISTINCT table_name, count(c.column_name) AS row_count
FROM staged_columns
LEFT JOIN staged_cells c USING (table_name, column_name)
GROUP BY table_name, column_name
ORDER BY row_count DESC, table_name
