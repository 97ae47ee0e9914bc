-- Every cell of the nine staging tables, nulls included.
SELECT 'customers' AS table_name, *
FROM raw_customers UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'orders', *
FROM raw_orders UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'order_items', *
FROM raw_order_items UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'order_payments', *
FROM raw_order_payments UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'order_reviews', *
FROM raw_order_reviews UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'products', *
FROM raw_products UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'sellers', *
FROM raw_sellers UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'geolocation', *
FROM raw_geolocation UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'category_translation', *
FROM raw_category_translation UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
