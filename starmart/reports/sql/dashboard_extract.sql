SELECT
    order_id, order_item_id, date_actual, year, month, isodow(date_actual) > 5 AS is_weekend,
    customer_unique_id, customer_city, customer_state,
    product_id, product_category_pt, product_category_en,
    seller_id, seller_city, seller_state,
    order_status, payment_type, price, freight_value, total_value
FROM star_rows
