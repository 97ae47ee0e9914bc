-- The update that wins for each order.
SELECT DISTINCT ON (order_id) *
FROM order_updates
WHERE order_id <> ''
ORDER BY changed_at DESC, update_id DESC
