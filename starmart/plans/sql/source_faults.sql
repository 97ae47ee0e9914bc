-- A row for each fault in the dimensions or the payments.
SELECT 'dim_customer' AS table_name FROM dim_customer
WHERE length(rtrim(customer_unique_id, ' ')) > 50 OR length(rtrim(customer_city, ' ')) > 100
    OR length(rtrim(customer_state, ' ')) > 2 OR length(rtrim(customer_zip_code_prefix, ' ')) > 10
UNION ALL
SELECT 'dim_seller' FROM dim_seller
WHERE length(rtrim(seller_id, ' ')) > 50 OR length(rtrim(seller_city, ' ')) > 100
    OR length(rtrim(seller_state, ' ')) > 2 OR length(rtrim(seller_zip_code_prefix, ' ')) > 10
UNION ALL
SELECT 'dim_product' FROM dim_product
WHERE length(rtrim(product_id, ' ')) > 50 OR length(rtrim(product_category_pt, ' ')) > 100
    OR length(rtrim(product_category_en, ' ')) > 100
UNION ALL
SELECT 'dim_payment_type' FROM dim_payment_type WHERE length(rtrim(payment_type, ' ')) > 20
UNION ALL
SELECT 'dim_order_status' FROM dim_order_status WHERE length(rtrim(order_status, ' ')) > 20
UNION ALL
SELECT 'sellers' FROM raw_sellers WHERE seller_id <> '' GROUP BY seller_id HAVING count(*) > 1
UNION ALL
SELECT 'products' FROM raw_products
LEFT JOIN raw_category_translation USING (product_category_name)
WHERE product_id <> ''
GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'products' FROM raw_products r JOIN dim_product d USING (product_id)
WHERE r.product_weight_g <> '' AND d.product_weight_g IS NULL
    OR r.product_length_cm <> '' AND d.product_length_cm IS NULL
    OR r.product_height_cm <> '' AND d.product_height_cm IS NULL
    OR r.product_width_cm <> '' AND d.product_width_cm IS NULL
    OR r.product_photos_qty <> '' AND d.product_photos_qty IS NULL
UNION ALL
SELECT 'order_payments' FROM typed_payments
WHERE payment_value <> '' AND amount IS NULL OR payment_installments <> '' AND installments IS NULL
