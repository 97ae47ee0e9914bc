-- The lowest row of each order.
SELECT DISTINCT ON (order_id) * FROM typed_orders WHERE order_id <> '' ORDER BY ALL
