WITH RECURSIVE edges AS (
    SELECT
        *,
        pair_orders / sum(pair_orders) OVER (PARTITION BY product_a) AS share,
        count(DISTINCT product_a) OVER () AS n
    FROM bought_together
), scores(step, product_id, neighbours, score) AS (
    SELECT 0, product_a, count(*), 1 / n FROM edges GROUP BY product_a, n
    UNION ALL
    SELECT step + 1, product_b, count(*), 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN edges ON product_a = product_id
    WHERE step < 20
    GROUP BY step, product_b, n
)
SELECT product_id, neighbours, score FROM scores WHERE step = 20
