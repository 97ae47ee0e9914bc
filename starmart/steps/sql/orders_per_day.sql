WITH sold AS (
    FROM purchase_dates SEMI JOIN raw_order_items USING (order_id)
), span AS (
    SELECT
        make_date(coalesce(min(year(date_actual)), 2016), 1, 1) AS first_day,
        make_date(coalesce(max(year(date_actual)), 2018), 12, 31) AS last_day
    FROM sold
)
SELECT date_actual, count(order_id) AS order_rows
FROM (SELECT first_day + unnest(range(last_day - first_day + 1))::INTEGER AS date_actual FROM span)
LEFT JOIN sold USING (date_actual)
GROUP BY ALL
