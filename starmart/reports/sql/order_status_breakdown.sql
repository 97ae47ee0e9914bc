SELECT
    order_status,
    count(DISTINCT order_id) AS orders_count,
    count(*) AS items_count,
    round((100 * orders_count / all_orders)::DECIMAL(32, 9), 1)::DECIMAL(4, 1) AS order_share_pct
FROM (SELECT *, count(DISTINCT order_id) OVER () AS all_orders FROM star_rows)
GROUP BY order_status, all_orders
