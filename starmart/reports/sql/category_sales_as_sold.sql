WITH versions AS (
    SELECT
        product_id, changed_at, update_id,
        coalesce(product_category_en, product_category_pt, 'unknown') AS category
    FROM accepted_product_updates
),
labelled AS (
    SELECT
        year, product_id, price,
        coalesce((
            SELECT v.category FROM versions v
            WHERE v.product_id = s.product_id AND changed_at::DATE < s.date_actual
            ORDER BY changed_at DESC, update_id DESC LIMIT 1
        ), category) AS sold_category,
        coalesce((
            SELECT v.category FROM versions v WHERE v.product_id = s.product_id
            ORDER BY changed_at DESC, update_id DESC LIMIT 1
        ), category) AS current_category
    FROM delivered_rows s
)
SELECT
    year, sold_category, current_category,
    sum(price)::DECIMAL(20, 2) AS revenue,
    count(*) AS items_sold,
    count(DISTINCT product_id) AS products
FROM labelled
GROUP BY ALL
