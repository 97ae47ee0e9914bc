SELECT *, lag(order_rows) OVER (PARTITION BY month ORDER BY year) AS prev_year_rows
FROM (SELECT year, month, count(*) AS order_rows FROM purchase_date_parts GROUP BY ALL)
