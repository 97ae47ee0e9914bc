SELECT DISTINCT order_id, dense_rank() OVER (ORDER BY order_id) AS order_sk
FROM raw_orders
WHERE order_id <> ''
