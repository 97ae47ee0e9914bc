WITH first_batch AS (
    SELECT DISTINCT ON (customer_unique_id)
        customer_unique_id, [customer_city, customer_state, customer_zip_code_prefix] AS address
    FROM raw_customers
    SEMI JOIN (FROM typed_orders WHERE purchased_at < DATE '2018-01-01') USING (customer_id)
    ORDER BY customer_id, customer_city, customer_state, customer_zip_code_prefix
)
SELECT
    (row_number() OVER (ORDER BY address IS NULL, customer_unique_id))::INTEGER AS customer_sk,
    d.* EXCLUDE (customer_sk),
    CASE
        WHEN address IS NULL THEN 'inserted'
        WHEN address IS DISTINCT FROM [customer_city, customer_state, customer_zip_code_prefix]
            THEN 'updated'
        ELSE 'kept'
    END AS action
FROM dim_customer d
LEFT JOIN first_batch USING (customer_unique_id)
