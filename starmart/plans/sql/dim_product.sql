SELECT
    (row_number() OVER (ORDER BY product_id))::INTEGER AS product_sk,
    product_id,
    nullif(product_category_name, '') AS product_category_pt,
    nullif(english, '') AS product_category_en,
    g.as_int AS product_weight_g,
    l.as_int AS product_length_cm,
    h.as_int AS product_height_cm,
    w.as_int AS product_width_cm,
    n.as_smallint AS product_photos_qty
FROM (SELECT DISTINCT ON (product_id) * FROM raw_products WHERE product_id <> '' ORDER BY ALL) p
LEFT JOIN (
    SELECT product_category_name, min(product_category_name_english) AS english
    FROM raw_category_translation
    GROUP BY ALL
) USING (product_category_name)
LEFT JOIN readings g ON g.text = p.product_weight_g
LEFT JOIN readings l ON l.text = p.product_length_cm
LEFT JOIN readings h ON h.text = p.product_height_cm
LEFT JOIN readings w ON w.text = p.product_width_cm
LEFT JOIN readings n ON n.text = p.product_photos_qty
