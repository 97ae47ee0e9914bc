WITH sold AS (SELECT product_id, count(DISTINCT order_id) AS n FROM delivered_rows GROUP BY ALL)
SELECT
    t.*,
    a.n AS orders_a,
    b.n AS orders_b,
    pair_orders * (SELECT count(DISTINCT order_id) FROM delivered_rows) / (a.n * b.n) AS lift
FROM bought_together t
JOIN sold a ON a.product_id = product_a
JOIN sold b ON b.product_id = product_b
WHERE product_a < product_b AND pair_orders >= 2
