-- The 52 staging columns, whether or not their tables have rows.
SELECT 'customers' AS table_name, column_name FROM (DESCRIBE raw_customers)
UNION ALL SELECT 'orders', column_name FROM (DESCRIBE raw_orders)
UNION ALL SELECT 'order_items', column_name FROM (DESCRIBE raw_order_items)
UNION ALL SELECT 'order_payments', column_name FROM (DESCRIBE raw_order_payments)
UNION ALL SELECT 'order_reviews', column_name FROM (DESCRIBE raw_order_reviews)
UNION ALL SELECT 'products', column_name FROM (DESCRIBE raw_products)
UNION ALL SELECT 'sellers', column_name FROM (DESCRIBE raw_sellers)
UNION ALL SELECT 'geolocation', column_name FROM (DESCRIBE raw_geolocation)
UNION ALL SELECT 'category_translation', column_name FROM (DESCRIBE raw_category_translation)
