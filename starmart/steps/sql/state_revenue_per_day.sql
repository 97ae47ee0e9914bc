SELECT customer_state, date_actual, sum(price)::DECIMAL(20, 2) AS revenue
FROM delivered_rows
GROUP BY ALL
