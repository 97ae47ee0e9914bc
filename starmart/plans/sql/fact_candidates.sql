-- All combinations of an item, an order and a customer row in which nothing required is blank.
SELECT
    l.*,
    customer_unique_id,
    order_status,
    purchased_at::DATE AS date_actual,
    coalesce(
        year(purchased_at) BETWEEN 2016 AND 2018
        AND order_item_id IS NOT NULL AND price IS NOT NULL AND freight_value IS NOT NULL,
        false
    ) AS loadable
FROM item_lines l
JOIN typed_orders USING (order_id)
JOIN raw_customers USING (customer_id)
WHERE customer_unique_id <> '' AND order_status <> '' AND order_purchase_timestamp <> ''
