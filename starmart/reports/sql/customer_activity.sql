-- How recently, how often and for how much each person has bought.
SELECT
    customer_unique_id,
    (DATE '2019-01-01' - max(date_actual))::INTEGER AS recency_days,
    count(DISTINCT order_id) AS orders_count,
    sum(price)::DECIMAL(20, 2) AS revenue
FROM delivered_rows
GROUP BY ALL
