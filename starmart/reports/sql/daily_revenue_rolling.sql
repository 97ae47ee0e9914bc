WITH days AS (
    SELECT s.customer_state, d.date_actual, coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
    FROM (SELECT DISTINCT customer_state FROM delivered_rows) s
    CROSS JOIN calendar_days d
    LEFT JOIN delivered_rows r
        ON r.date_actual = d.date_actual AND r.customer_state IS NOT DISTINCT FROM s.customer_state
    GROUP BY ALL
)
SELECT
    *,
    (sum(revenue) OVER (by_day ROWS 6 PRECEDING))::DECIMAL(20, 2) AS revenue_7d,
    (sum(revenue) OVER (by_day ROWS 27 PRECEDING))::DECIMAL(20, 2) AS revenue_28d,
    (sum(revenue) OVER in_year)::DECIMAL(20, 2) AS revenue_ytd
FROM days
WINDOW
    by_day AS (PARTITION BY customer_state ORDER BY date_actual),
    in_year AS (PARTITION BY customer_state, year(date_actual) ORDER BY date_actual)
