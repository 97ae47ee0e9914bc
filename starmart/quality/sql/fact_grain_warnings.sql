SELECT
    order_id,
    order_item_id,
    count(*) AS fact_rows,
    count(DISTINCT order_status) AS statuses,
    sum(price)::DECIMAL(20, 2) AS price_total,
    (sum(price) - max(price))::DECIMAL(20, 2) AS excess_price
FROM star_rows
GROUP BY ALL
HAVING count(*) > 1
