SELECT
    year(purchased_at)::SMALLINT AS year,
    month(purchased_at)::SMALLINT AS month,
    count(*) AS delivered_orders,
    round(avg(delivered_at::DATE - purchased_at::DATE)::DECIMAL(32, 9), 2)::DECIMAL(12, 2)
        AS avg_delivery_days,
    count(estimated_at) AS estimated_orders,
    count(*) FILTER (delivered_at::DATE <= estimated_at::DATE) AS on_time_orders,
    round((100 * on_time_orders / nullif(estimated_orders, 0))::DECIMAL(32, 9), 1)::DECIMAL(4, 1)
        AS on_time_pct
FROM order_timelines
WHERE order_status = 'delivered' AND purchased_at IS NOT NULL AND delivered_at IS NOT NULL
GROUP BY 1, 2
