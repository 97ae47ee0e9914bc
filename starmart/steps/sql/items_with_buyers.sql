SELECT order_id, order_item_id, order_status, purchased_at::DATE AS date_actual, customer_unique_id
FROM raw_order_items
JOIN typed_orders USING (order_id)
JOIN raw_customers USING (customer_id)
WHERE customer_unique_id <> '' AND order_status <> '' AND order_purchase_timestamp <> ''
