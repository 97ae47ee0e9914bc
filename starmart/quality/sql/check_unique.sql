SELECT table_name, key[1] AS key_1, key[2] AS key_2,
    count(*) AS row_count, count(DISTINCT whole) AS distinct_rows
FROM (
    SELECT 'customers' AS table_name, [customer_id] AS key, [*COLUMNS(*)] AS whole
    FROM raw_customers
    UNION ALL SELECT 'orders', [order_id], [*COLUMNS(*)] FROM raw_orders
    UNION ALL SELECT 'order_items', [order_id, order_item_id], [*COLUMNS(*)] FROM raw_order_items
    UNION ALL SELECT 'order_payments', [order_id, payment_sequential], [*COLUMNS(*)]
    FROM raw_order_payments
    UNION ALL SELECT 'order_reviews', [review_id], [*COLUMNS(*)] FROM raw_order_reviews
    UNION ALL SELECT 'products', [product_id], [*COLUMNS(*)] FROM raw_products
    UNION ALL SELECT 'sellers', [seller_id], [*COLUMNS(*)] FROM raw_sellers
    UNION ALL SELECT 'category_translation', [product_category_name], [*COLUMNS(*)]
    FROM raw_category_translation
)
WHERE key[1] <> '' AND key[-1] <> ''
GROUP BY ALL
HAVING row_count > 1
