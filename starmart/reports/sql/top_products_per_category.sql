WITH ranked AS (
    SELECT
        category,
        year,
        rank() OVER (PARTITION BY category, year ORDER BY sum(price) DESC, product_id)
            AS product_rank,
        product_id,
        sum(price)::DECIMAL(20, 2) AS revenue,
        count(*) AS items_sold
    FROM delivered_rows
    GROUP BY category, year, product_id
)
SELECT r.*, earlier.product_rank AS prev_year_rank
FROM ranked r
LEFT JOIN ranked earlier ON earlier.product_id = r.product_id AND earlier.year + 1 = r.year
WHERE r.product_rank <= 3
