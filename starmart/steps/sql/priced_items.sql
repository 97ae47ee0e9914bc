FROM raw_order_items WHERE price <> '' AND freight_value <> ''
