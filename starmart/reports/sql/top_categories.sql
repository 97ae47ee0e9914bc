SELECT
    (rank() OVER (ORDER BY sum(price) DESC, category))::INTEGER AS category_rank,
    category,
    sum(price)::DECIMAL(20, 2) AS revenue,
    count(*) AS items_sold,
    count(DISTINCT order_id) AS orders_count
FROM delivered_rows
GROUP BY category
QUALIFY category_rank <= 10
ORDER BY category_rank
