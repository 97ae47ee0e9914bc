SELECT order_id, year, monthname(date_actual) AS month_name, seller_id, seller_state, price
FROM delivered_rows
