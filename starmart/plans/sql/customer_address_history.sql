WITH placed AS (
    SELECT
        customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, purchased_at,
        row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchased_at, order_id) AS nth,
        nth - row_number() OVER (
            PARTITION BY customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
            ORDER BY purchased_at, order_id
        ) AS run
    FROM order_timelines
    JOIN customer_rows USING (customer_id)
    WHERE purchased_at IS NOT NULL AND customer_unique_id <> ''
)
SELECT
    customer_unique_id,
    (row_number() OVER runs)::INTEGER AS version,
    customer_zip_code_prefix,
    customer_city,
    customer_state,
    min(purchased_at) AS valid_from,
    lead(min(purchased_at)) OVER runs AS valid_to,
    count(*) AS orders_count
FROM placed
GROUP BY customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, run
WINDOW runs AS (PARTITION BY customer_unique_id ORDER BY min(nth))
