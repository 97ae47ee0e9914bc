SELECT
    seller_id,
    coalesce(sum(earned), 0)::DECIMAL(20, 2) AS revenue,
    count(order_id) AS orders_count,
    count(*) FILTER (order_status = 'canceled') AS canceled_orders,
    count(*) FILTER (delivered_at::DATE > estimated_at::DATE) AS late_orders,
    count(review_score) AS reviewed_orders,
    round(avg(review_score)::DECIMAL(32, 9), 2)::DECIMAL(3, 2) AS avg_review_score
FROM dim_seller
LEFT JOIN (
    SELECT seller_id, order_id, sum(price) FILTER (order_status = 'delivered') AS earned
    FROM star_rows
    GROUP BY ALL
) USING (seller_id)
LEFT JOIN order_timelines USING (order_id)
LEFT JOIN order_latest_review USING (order_id)
GROUP BY ALL
