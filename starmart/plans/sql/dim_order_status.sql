SELECT (row_number() OVER (ORDER BY order_status))::INTEGER AS order_status_sk, order_status
FROM raw_orders
WHERE order_status <> ''
GROUP BY order_status
