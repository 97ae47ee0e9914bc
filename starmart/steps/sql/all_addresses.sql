SELECT 'customers' AS source, customer_state AS state, customer_city AS city FROM raw_customers
UNION ALL SELECT 'sellers', seller_state, seller_city FROM raw_sellers
UNION ALL SELECT 'geolocation', geolocation_state, geolocation_city FROM raw_geolocation
