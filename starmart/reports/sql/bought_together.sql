-- For each two different products, in both directions: the orders that hold both.
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM delivered_rows)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
FROM baskets a
JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY ALL
