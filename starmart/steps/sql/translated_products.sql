SELECT product_id, product_category_pt, product_category_en FROM dim_product
