SELECT
    customer_state,
    count(DISTINCT customer_unique_id) AS customers,
    count(DISTINCT order_id) AS orders_count,
    round((sum(price) / orders_count)::DECIMAL(32, 9), 2)::DECIMAL(20, 2) AS avg_order_value
FROM delivered_rows
GROUP BY customer_state
