SELECT
    year,
    month,
    round((100 * order_rows / prev_year_rows - 100)::DECIMAL(32, 9), 1)::DECIMAL(24, 1)
        AS growth_pct
FROM monthly_order_rows
