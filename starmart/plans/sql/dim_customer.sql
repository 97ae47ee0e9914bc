SELECT (row_number() OVER (ORDER BY customer_unique_id))::INTEGER AS customer_sk, *
FROM (
    SELECT customer_unique_id, customer_city, customer_state, customer_zip_code_prefix
    FROM raw_customers
    WHERE customer_unique_id <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_unique_id
        ORDER BY customer_id, customer_city, customer_state, customer_zip_code_prefix
    )
)
