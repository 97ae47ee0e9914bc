SELECT order_id, order_item_id, seller_sk FROM raw_order_items JOIN dim_seller USING (seller_id)
