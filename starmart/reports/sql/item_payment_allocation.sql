WITH weighed AS (
    SELECT
        *,
        (100 * greatest(total_value, 0))::HUGEINT AS worth,
        if(sum(worth) OVER (PARTITION BY order_id) > 0, worth, 1) AS weight
    FROM star_rows
), summed AS (
    SELECT
        *,
        (100 * payment_value)::HUGEINT AS cents,
        sum(weight) OVER (PARTITION BY order_id) AS whole,
        sum(weight) OVER (
            PARTITION BY order_id
            ORDER BY order_item_id, product_id, seller_id, total_value NULLS FIRST
            ROWS UNBOUNDED PRECEDING
        ) AS so_far
    FROM weighed
)
SELECT
    order_id, order_item_id, product_id, seller_id, total_value,
    (0.01 * (cents * so_far // whole - cents * (so_far - weight) // whole)::BIGINT)::DECIMAL(10, 2)
        AS paid_share
FROM summed
