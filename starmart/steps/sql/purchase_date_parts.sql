SELECT
    *,
    year(date_actual)::SMALLINT AS year,
    quarter(date_actual)::SMALLINT AS quarter,
    month(date_actual)::SMALLINT AS month,
    day(date_actual)::SMALLINT AS day,
    dayofweek(date_actual)::SMALLINT AS day_of_week,
    weekofyear(date_actual)::SMALLINT AS week_of_year
FROM purchase_dates
