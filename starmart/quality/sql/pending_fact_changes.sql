SELECT * EXCLUDE (change), sum(change)::BIGINT AS row_change
FROM (
    SELECT * EXCLUDE (touched), 1 AS change FROM fact_incremental_merge
    UNION ALL
    SELECT
        order_id, order_item_id, customer_unique_id, product_id, seller_id, date_sk, order_status,
        price, freight_value, payment_value, -1
    FROM star_rows
)
GROUP BY ALL
HAVING sum(change) <> 0
