SELECT
    (delivered_at::DATE - estimated_at::DATE)::INTEGER AS delay_days,
    count(*) AS orders_count,
    count(review_score) AS reviewed_orders,
    count(*) FILTER (review_score <= 2) AS low_score_orders,
    round(avg(review_score)::DECIMAL(32, 9), 2)::DECIMAL(3, 2) AS avg_review_score
FROM order_timelines
LEFT JOIN order_latest_review USING (order_id)
WHERE order_status = 'delivered' AND delay_days IS NOT NULL
GROUP BY ALL
