WITH months AS (
    SELECT year, month, sum(price)::DECIMAL(20, 2) AS revenue FROM delivered_rows GROUP BY ALL
)
SELECT
    m.*,
    earlier.revenue AS prev_month_revenue,
    round((100 * m.revenue / nullif(earlier.revenue, 0) - 100)::DECIMAL(32, 9), 1)::DECIMAL(24, 1)
        AS growth_pct
FROM months m
LEFT JOIN months earlier ON earlier.year * 12 + earlier.month + 1 = m.year * 12 + m.month
ORDER BY m.year, m.month
