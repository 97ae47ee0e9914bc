SELECT order_id, 'approved_before_purchase' AS rule,
    date_diff('second', approved_at, purchased_at) AS seconds_early
FROM order_timelines WHERE approved_at < purchased_at
UNION ALL
SELECT order_id, 'shipped_before_approval', date_diff('second', shipped_at, approved_at)
FROM order_timelines WHERE shipped_at < approved_at
UNION ALL
SELECT order_id, 'delivered_before_shipping', date_diff('second', delivered_at, shipped_at)
FROM order_timelines WHERE delivered_at < shipped_at
UNION ALL
SELECT order_id, 'delivered_without_date', NULL
FROM order_timelines WHERE order_status = 'delivered' AND delivered_at IS NULL
UNION ALL
SELECT order_id, 'date_without_delivered', NULL
FROM order_timelines WHERE order_status IS DISTINCT FROM 'delivered' AND delivered_at IS NOT NULL
