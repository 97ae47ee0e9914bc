-- Every staged order row, with its five times.
SELECT
    o.*,
    a.as_time AS purchased_at,
    b.as_time AS approved_at,
    c.as_time AS shipped_at,
    d.as_time AS delivered_at,
    e.as_time AS estimated_at
FROM raw_orders o
LEFT JOIN readings a ON a.text = o.order_purchase_timestamp
LEFT JOIN readings b ON b.text = o.order_approved_at
LEFT JOIN readings c ON c.text = o.order_delivered_carrier_date
LEFT JOIN readings d ON d.text = o.order_delivered_customer_date
LEFT JOIN readings e ON e.text = o.order_estimated_delivery_date
