SELECT order_status, count(*) AS order_rows FROM raw_orders GROUP BY ALL
