-- The product updates that can be loaded, typed and translated.
SELECT
    update_id, changed_at, batch_number, product_id,
    nullif(product_category_name, '') AS product_category_pt,
    nullif(english, '') AS product_category_en,
    g.as_int AS product_weight_g,
    l.as_int AS product_length_cm,
    h.as_int AS product_height_cm,
    w.as_int AS product_width_cm,
    try_cast(n.as_int AS SMALLINT) AS product_photos_qty
FROM product_updates p
LEFT JOIN (
    SELECT product_category_name, min(product_category_name_english) AS english, count(*) AS names
    FROM raw_category_translation
    GROUP BY ALL
) USING (product_category_name)
LEFT JOIN product_update_numbers g ON g.text = p.product_weight_g
LEFT JOIN product_update_numbers l ON l.text = p.product_length_cm
LEFT JOIN product_update_numbers h ON h.text = p.product_height_cm
LEFT JOIN product_update_numbers w ON w.text = p.product_width_cm
LEFT JOIN product_update_numbers n ON n.text = p.product_photos_qty
WHERE product_id <> '' AND length(rtrim(product_id, ' ')) <= 50
    AND coalesce(length(rtrim(product_category_name, ' ')), 0) <= 100
    AND coalesce(length(rtrim(english, ' ')), 0) <= 100
    AND coalesce(names, 0) < 2
    AND (g.text IS NULL OR g.as_int IS NOT NULL)
    AND (l.text IS NULL OR l.as_int IS NOT NULL)
    AND (h.text IS NULL OR h.as_int IS NOT NULL)
    AND (w.text IS NULL OR w.as_int IS NOT NULL)
    AND (n.text IS NULL OR try_cast(n.as_int AS SMALLINT) IS NOT NULL)
