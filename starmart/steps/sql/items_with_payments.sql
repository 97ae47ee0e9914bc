SELECT order_id, order_item_id, total_payment_value, total_installments, dominant_payment_type
FROM raw_order_items
LEFT JOIN order_payment_rollup USING (order_id)
