SELECT
    order_id,
    count(*) AS item_rows,
    sum(item_price)::DECIMAL(20, 2) AS price_total,
    sum(item_freight)::DECIMAL(20, 2) AS freight_total
FROM typed_items
GROUP BY ALL
