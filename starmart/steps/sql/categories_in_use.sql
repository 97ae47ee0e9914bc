SELECT DISTINCT product_category_name FROM raw_products WHERE product_category_name <> ''
