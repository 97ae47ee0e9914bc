SELECT
    customer_state,
    sum(price)::DECIMAL(20, 2) AS revenue,
    sum(freight_value)::DECIMAL(20, 2) AS freight,
    count(*) AS items_sold,
    count(DISTINCT order_id) AS orders_count
FROM delivered_rows
GROUP BY ALL
