SELECT
    order_id,
    item_number AS order_item_id,
    product_id,
    seller_id,
    item_price AS price,
    item_freight AS freight_value,
    try_cast(item_price + item_freight AS DECIMAL(10, 2)) AS total_value
FROM typed_items i
WHERE i.price <> '' AND i.freight_value <> ''
