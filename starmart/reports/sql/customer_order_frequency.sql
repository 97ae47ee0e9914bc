SELECT
    orders_count,
    count(*) AS customers,
    sum(a.revenue)::DECIMAL(20, 2) AS revenue,
    round((sum(a.revenue) / sum(orders_count))::DECIMAL(32, 9), 2)::DECIMAL(20, 2)
        AS avg_order_value
FROM customer_activity a
GROUP BY orders_count
ORDER BY orders_count
