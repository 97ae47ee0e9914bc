WITH merged AS (
    SELECT *, false AS touched FROM raw_orders ANTI JOIN latest_updates USING (order_id)
    UNION ALL BY NAME
    SELECT *, true AS touched FROM latest_updates
)
SELECT
    order_id, order_item_id, customer_unique_id, product_id, seller_id,
    strftime(as_time, '%Y%m%d')::INTEGER AS date_sk,
    order_status, price, freight_value,
    try_cast(total_payment_value AS DECIMAL(10, 2)) AS payment_value,
    touched
FROM item_lines
JOIN merged USING (order_id)
JOIN raw_customers USING (customer_id)
JOIN readings ON text = order_purchase_timestamp
LEFT JOIN order_payment_rollup USING (order_id)
WHERE customer_unique_id <> '' AND order_status <> '' AND year(as_time) BETWEEN 2016 AND 2018
    AND order_item_id IS NOT NULL AND price IS NOT NULL AND freight_value IS NOT NULL
