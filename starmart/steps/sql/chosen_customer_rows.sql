FROM customer_rows
