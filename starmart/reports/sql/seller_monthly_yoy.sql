WITH months AS (
    SELECT
        seller_id,
        year,
        month,
        sum(price)::DECIMAL(20, 2) AS revenue,
        count(DISTINCT order_id) AS orders_count,
        lag(revenue) OVER (PARTITION BY seller_id, month ORDER BY year) AS prev_year_revenue,
        sum(revenue) OVER (PARTITION BY year, month) AS market
    FROM delivered_rows
    GROUP BY seller_id, year, month
)
SELECT
    * EXCLUDE (market),
    round((100 * revenue / nullif(prev_year_revenue, 0) - 100)::DECIMAL(32, 9), 1)::DECIMAL(24, 1)
        AS yoy_growth_pct,
    round((100 * revenue / nullif(market, 0))::DECIMAL(36, 12), 1)::DECIMAL(24, 1)
        AS month_share_pct
FROM months
