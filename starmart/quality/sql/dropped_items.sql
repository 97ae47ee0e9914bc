WITH items AS MATERIALIZED (
    SELECT *, row_number() OVER () AS item_row FROM typed_items
), attempts AS (
    SELECT
        item_row,
        CASE
            WHEN o.order_id IS NULL THEN (1, 'no_order')
            WHEN coalesce(customer_unique_id, '') = '' THEN (2, 'no_customer')
            WHEN product_sk IS NULL THEN (3, 'no_product')
            WHEN seller_sk IS NULL THEN (4, 'no_seller')
            WHEN coalesce(order_status, '') = '' THEN (5, 'no_status')
            WHEN coalesce(order_purchase_timestamp, '') = '' THEN (6, 'no_purchase_time')
            WHEN coalesce(price, '') = '' THEN (7, 'no_price')
            WHEN coalesce(freight_value, '') = '' THEN (8, 'no_freight')
            WHEN year(purchased_at) BETWEEN 2016 AND 2018
                AND item_number + item_price + item_freight IS NOT NULL THEN (10, 'loaded')
            ELSE (9, 'fault')
        END AS progress
    FROM items
    LEFT JOIN typed_orders o USING (order_id)
    LEFT JOIN raw_customers USING (customer_id)
    LEFT JOIN dim_product USING (product_id)
    LEFT JOIN dim_seller USING (seller_id)
)
SELECT order_id, order_item_id, product_id, seller_id, price, reason
FROM items
JOIN (SELECT item_row, max(progress)[2] AS reason FROM attempts GROUP BY ALL) USING (item_row)
WHERE reason <> 'loaded'
