SELECT
    order_id,
    order_status,
    nullif(customer_unique_id, '') AS customer_unique_id,
    nullif(customer_state, '') AS customer_state,
    nullif(customer_zip_code_prefix, '') AS customer_zip_code_prefix,
    purchased_at, approved_at, shipped_at, delivered_at, estimated_at,
    coalesce(items, 0) AS item_rows,
    prices::DECIMAL(20, 2) AS price_total,
    freights::DECIMAL(20, 2) AS freight_total,
    total_payment_value AS paid_total
FROM order_timelines
LEFT JOIN customer_rows USING (customer_id)
LEFT JOIN order_payment_rollup USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS items, sum(item_price) AS prices, sum(item_freight) AS freights
    FROM typed_items
    GROUP BY ALL
) USING (order_id)
