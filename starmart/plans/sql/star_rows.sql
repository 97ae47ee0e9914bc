-- Every fact row, with all that the dimensions tell about it.
SELECT
    c.* EXCLUDE (loadable),
    u.* EXCLUDE (customer_unique_id),
    p.* EXCLUDE (product_id),
    s.* EXCLUDE (seller_id),
    order_status_sk,
    payment_type_sk,
    payment_type,
    strftime(date_actual, '%Y%m%d')::INTEGER AS date_sk,
    year(date_actual)::SMALLINT AS year,
    month(date_actual)::SMALLINT AS month,
    coalesce(product_category_en, product_category_pt, 'unknown') AS category,
    try_cast(total_payment_value AS DECIMAL(10, 2)) AS payment_value,
    try_cast(total_installments AS SMALLINT) AS payment_installments,
    try_cast(price + freight_value AS DECIMAL(10, 2)) AS total_value
FROM fact_candidates c
JOIN dim_customer u USING (customer_unique_id)
JOIN dim_product p USING (product_id)
JOIN dim_seller s USING (seller_id)
JOIN dim_order_status USING (order_status)
LEFT JOIN order_payment_rollup USING (order_id)
LEFT JOIN dim_payment_type ON payment_type = dominant_payment_type
WHERE loadable
