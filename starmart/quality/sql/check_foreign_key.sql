SELECT table_name AS child_table, column_name AS child_column, text AS missing_value,
    count(*) AS orphan_rows
FROM staged_cells child
JOIN (
    VALUES
        ('orders', 'customer_id', 'customers'),
        ('order_items', 'order_id', 'orders'),
        ('order_payments', 'order_id', 'orders'),
        ('order_reviews', 'order_id', 'orders'),
        ('order_items', 'product_id', 'products'),
        ('order_items', 'seller_id', 'sellers'),
        ('products', 'product_category_name', 'category_translation')
) link(table_name, column_name, parent_table) USING (table_name, column_name)
WHERE text IS NOT NULL AND NOT EXISTS (
    FROM staged_cells parent
    WHERE parent.table_name = parent_table
        AND parent.column_name = child.column_name AND parent.text = child.text
)
GROUP BY ALL
