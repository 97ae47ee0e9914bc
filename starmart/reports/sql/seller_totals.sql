-- What each seller has delivered.
SELECT
    seller_id,
    seller_city,
    seller_state,
    sum(price)::DECIMAL(20, 2) AS revenue,
    count(*) AS items_sold,
    count(DISTINCT order_id) AS orders_count
FROM delivered_rows
GROUP BY ALL
