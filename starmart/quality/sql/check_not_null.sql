SELECT
    table_name,
    column_name,
    count(c.column_name) AS row_count,
    row_count - count(text) AS null_count,
    count(*) FILTER (text = '') AS empty_count,
    null_count + empty_count = 0 AS passed
FROM staged_columns
LEFT JOIN staged_cells c USING (table_name, column_name)
WHERE table_name IN ('customers', 'orders', 'order_items', 'products', 'sellers')
    AND (
        suffix(column_name, '_id')
        OR column_name IN ('order_status', 'order_purchase_timestamp', 'price', 'freight_value')
    )
GROUP BY table_name, column_name
