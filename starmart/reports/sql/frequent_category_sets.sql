WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, category,
        greatest(5, count(DISTINCT order_id) OVER () / 5000) AS needed
    FROM delivered_rows
), holders(categories, order_id) AS (
    SELECT DISTINCT []::VARCHAR[], order_id FROM baskets
    UNION ALL
    SELECT list_append(categories, category), order_id
    FROM holders JOIN baskets USING (order_id)
    WHERE len(categories) = 0 OR category > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= needed
)
SELECT categories, len(categories)::INTEGER AS set_size, count(*) AS orders_count
FROM holders
WHERE len(categories) > 0
GROUP BY ALL
