SELECT product_id, nullif(product_category_name, '') AS product_category_pt FROM raw_products
