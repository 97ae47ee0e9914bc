SELECT
    strftime(date_actual, '%Y%m%d')::INTEGER AS date_sk,
    date_actual,
    strftime(date_actual, '%Y')::SMALLINT AS year,
    quarter(date_actual)::SMALLINT AS quarter,
    strftime(date_actual, '%m')::SMALLINT AS month,
    strftime(date_actual, '%B') AS month_name,
    strftime(date_actual, '%d')::SMALLINT AS day,
    strftime(date_actual, '%w')::SMALLINT AS day_of_week,
    strftime(date_actual, '%A') AS day_name,
    isodow(date_actual) > 5 AS is_weekend,
    strftime(date_actual, '%V')::SMALLINT AS week_of_year
FROM orders_per_day
