WITH RECURSIVE links AS (
    FROM bought_together WHERE pair_orders >= 2
), reached(product_id, origin) AS (
    SELECT product_a, product_a FROM links GROUP BY ALL HAVING product_a < min(product_b)
    UNION
    SELECT product_b, origin FROM reached JOIN links ON product_a = product_id
    WHERE origin < product_b
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY product_id
