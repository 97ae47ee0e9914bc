WITH shipments AS (
    SELECT seller_state, customer_state, order_id,
        sum(price) AS prices, sum(freight_value) AS freights
    FROM delivered_rows
    GROUP BY ALL
), durations AS (
    SELECT order_id, (delivered_at::DATE - purchased_at::DATE)::INTEGER AS days
    FROM order_timelines
    WHERE days >= 0
)
SELECT
    seller_state,
    customer_state,
    sum(prices)::DECIMAL(20, 2) AS revenue,
    sum(freights)::DECIMAL(20, 2) AS freight,
    count(*) AS orders_count,
    count(days) AS timed_orders,
    list(days ORDER BY days)[(count(days) + 1) // 2] AS p50_days,
    list(days ORDER BY days)[(9 * count(days) + 9) // 10] AS p90_days
FROM shipments
LEFT JOIN durations USING (order_id)
GROUP BY ALL
