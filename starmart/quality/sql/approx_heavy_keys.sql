SELECT
    column_name,
    text AS key_value,
    count(*) AS approx_rows,
    (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS total_rows
FROM staged_cells
WHERE table_name = 'order_items' AND column_name IN ('seller_id', 'product_id', 'order_id')
    AND text <> ''
GROUP BY column_name, text
QUALIFY 200 * approx_rows >= total_rows
