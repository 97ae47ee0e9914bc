WITH years AS (
    SELECT
        year,
        sum(price)::DECIMAL(20, 2) AS revenue,
        count(*) AS items_sold,
        count(DISTINCT order_id) AS orders_count
    FROM delivered_rows
    GROUP BY ALL
)
SELECT
    y.*,
    earlier.revenue AS prev_year_revenue,
    round((100 * y.revenue / nullif(earlier.revenue, 0) - 100)::DECIMAL(32, 9), 1)::DECIMAL(24, 1)
        AS growth_pct
FROM years y
LEFT JOIN years earlier ON earlier.year + 1 = y.year
ORDER BY y.year
