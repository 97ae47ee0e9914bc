SELECT *, monthname(date_actual) AS month_name, dayname(date_actual) AS day_name FROM purchase_dates
