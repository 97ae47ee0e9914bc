SELECT seller_id, count(DISTINCT order_id) AS orders_count FROM raw_order_items GROUP BY ALL
