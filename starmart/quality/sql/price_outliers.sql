SELECT
    order_id, order_item_id, product_id, seller_id, price,
    median(price::DECIMAL(11, 3)) OVER (PARTITION BY product_id) AS median_price,
    CASE WHEN price > 3 * median_price THEN 'high' WHEN 3 * price < median_price THEN 'low' END
        AS direction
FROM star_rows
QUALIFY count(*) OVER (PARTITION BY product_id) >= 5 AND median_price > 0 AND direction IS NOT NULL
