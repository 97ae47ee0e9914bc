FROM raw_customers WHERE customer_unique_id <> ''
