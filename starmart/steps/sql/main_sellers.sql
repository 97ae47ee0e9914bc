SELECT DISTINCT ON (order_id) order_id, seller_id
FROM typed_items
ORDER BY item_price DESC, seller_id
