SELECT *, isodow(date_actual) > 5 AS is_weekend FROM purchase_dates
