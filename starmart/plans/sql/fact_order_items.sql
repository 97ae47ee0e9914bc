SELECT
    row_number() OVER (
        ORDER BY year, month, seller_sk, date_sk, order_id, order_item_id,
            customer_sk, product_sk, order_status_sk, price, freight_value
    ) AS order_item_fact_sk,
    order_id, order_item_id, customer_sk, product_sk, seller_sk, date_sk, order_status_sk,
    payment_type_sk, price, freight_value, payment_value, payment_installments, total_value,
    customer_unique_id, product_id, seller_id, order_status, payment_type
FROM star_rows
