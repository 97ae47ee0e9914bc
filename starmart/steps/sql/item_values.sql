SELECT * EXCLUDE (product_id, seller_id)
FROM store_typed_items
WHERE order_item_id IS NOT NULL AND price IS NOT NULL AND freight_value IS NOT NULL
