WITH months AS (
    SELECT
        year,
        month,
        monthname(date_actual) AS month_name,
        sum(price)::DECIMAL(20, 2) AS revenue,
        count(*) AS items_sold,
        count(DISTINCT order_id) AS orders_count
    FROM delivered_rows
    GROUP BY ALL
)
SELECT
    m.*,
    earlier.revenue AS prev_year_revenue,
    round((100 * m.revenue / nullif(earlier.revenue, 0) - 100)::DECIMAL(32, 9), 1)::DECIMAL(24, 1)
        AS yoy_growth_pct
FROM months m
ASOF LEFT JOIN months earlier ON m.month = earlier.month AND m.year > earlier.year
ORDER BY m.year, m.month
