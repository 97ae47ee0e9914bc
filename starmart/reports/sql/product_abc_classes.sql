SELECT
    product_id,
    rank() OVER best_first AS product_rank,
    revenue,
    (sum(revenue) OVER best_first)::DECIMAL(20, 2) AS cumulative_revenue,
    CASE
        WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
        WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (SELECT product_id, sum(price)::DECIMAL(20, 2) AS revenue FROM delivered_rows GROUP BY ALL)
WHERE revenue > 0
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
