-- The lowest row of each customer id.
SELECT DISTINCT ON (customer_id) * FROM raw_customers ORDER BY ALL
