-- The items that have a known product, a known seller, a price and a freight value.
SELECT
    order_id,
    item_number AS order_item_id,
    product_id,
    seller_id,
    item_price AS price,
    item_freight AS freight_value
FROM typed_items i
SEMI JOIN dim_product USING (product_id)
SEMI JOIN dim_seller USING (seller_id)
WHERE i.price <> '' AND i.freight_value <> ''
